"""Queries for embedding files, token embedding lookups and context features."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from tokenloom.functions.arrays import element_columns, format_ids
from tokenloom.functions.vectors import add_positional_encoding, positional_terms
from tokenloom.operators.embedding_file import load_vectors, rejected_lines
from tokenloom.operators.prediction import prompt_features
from tokenloom.operators.windows import with_fixed_length_context
from tokenloom.plans.vectors import run_embed_job
from tokenloom.queries.inputs import (
    SEQUENCE_WINDOW_KEYS,
    read_embeddings,
    read_sequence_windows,
    read_sequences,
)
from tokenloom.runtime import create_scratch_path
from tokenloom.settings import DEFAULT_FORMAT
from tokenloom.sources.commits import commit_overwrite
from tokenloom.sources.tables import read_table, get_table_path


def embedding_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one vector per token ID from its first valid line in the embedding file."""
    vectors = load_vectors(read_table(spark, data_dir, "embedding_lines"))
    return vectors.select("token_id", "line_no", "word", *_vector_columns())


def embedding_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected embedding lines and their reasons to a quarantine table and return it."""
    rejected = rejected_lines(read_table(spark, data_dir, "embedding_lines"))
    return commit_overwrite(rejected, create_scratch_path(spark, "rejected-lines"))


def build_embedding_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``embed`` job and return each token's count and its vector from the new file."""
    corpus_path = get_table_path(data_dir, "corpus_lines")
    tokens = run_embed_job(
        spark, corpus_path, create_scratch_path(spark, "embedding-file")
    )
    return tokens.select("token_id", "n_occurrences", *_vector_columns())


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the embedding for each token occurrence and flag out-of-vocabulary (OOV) tokens."""
    occurrences = read_sequences(spark, data_dir).selectExpr(
        "seq_id", "posexplode(tokens) AS (token_idx, token_id)"
    )
    embedded = read_embeddings(spark, data_dir).find(
        occurrences, ["seq_id", "token_idx"]
    )
    return embedded.select(
        "seq_id", "token_idx", "token_id", "is_oov", *_vector_columns()
    )


def oov_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic fill vector for each distinct OOV token in the sequences."""
    token_counts = (
        read_sequences(spark, data_dir)
        .selectExpr("explode(tokens) AS token_id")
        .groupBy("token_id")
        .agg(expr("count(*) AS n_occurrences"))
    )
    oov_df = (
        read_embeddings(spark, data_dir)
        .attach(token_counts, ["token_id"])
        .filter("is_oov")
    )
    return oov_df.select("token_id", "n_occurrences", *_vector_columns())


def oov_fill_per_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a separate fill vector for each window slot that holds an OOV token."""
    keys = [*SEQUENCE_WINDOW_KEYS, "slot"]
    slots = read_sequence_windows(spark, data_dir).selectExpr(
        *SEQUENCE_WINDOW_KEYS, "posexplode(context) AS (slot, token_id)"
    )
    embeddings = read_embeddings(
        spark, data_dir, replace(DEFAULT_FORMAT, fill="occurrence")
    )
    oov_df = embeddings.attach(slots, keys).filter("is_oov")
    return oov_df.select(*keys, "token_id", *_vector_columns())


def positional_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both positional encoding variants to the vectors of each sequence's last context."""
    slots = with_fixed_length_context(read_sequences(spark, data_dir)).selectExpr(
        "seq_id", "posexplode_outer(context) AS (slot, token_id)"
    )
    variants = [
        struct(
            lit(variant).alias("variant_name"),
            add_positional_encoding("vector", "slot", positional_terms(variant)).alias(
                "vector"
            ),
        )
        for variant in ("sine", "interleaved")
    ]
    return (
        read_embeddings(spark, data_dir)
        .attach(slots, ["seq_id", "slot"])
        .select("seq_id", "slot", "token_id", inline(array(*variants)))
        .select("seq_id", "variant_name", "slot", "token_id", *_vector_columns())
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and position-encoded features for each token sequence window."""
    windows = read_sequence_windows(spark, data_dir)
    examples = read_embeddings(spark, data_dir).examples(windows, SEQUENCE_WINDOW_KEYS)
    return examples.select(*SEQUENCE_WINDOW_KEYS, "label", *feature_columns())


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the context and model input features for each prompt."""
    prompts = read_table(spark, data_dir, "prompts").dropDuplicates(["prompt_id"])
    return prompt_features(prompts, read_embeddings(spark, data_dir)).select(
        "prompt_id", format_ids("context").alias("context"), "n_oov", *feature_columns()
    )


def feature_columns() -> list[Column]:
    """Expand the ``features`` array into columns ``f0``, ``f1``, ..."""
    return element_columns("features", DEFAULT_FORMAT.input_size, "f")


def _vector_columns() -> list[Column]:
    return element_columns("vector", DEFAULT_FORMAT.embedding_width, "e")
