"""Job that builds an embedding file from a corpus, for users without pretrained embeddings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tokenloom.filesystem import validate_paths
from tokenloom.functions.tokenizer import pin_vocabulary, vocabulary_of
from tokenloom.operators.decoding import with_pieces
from tokenloom.operators.embedding_file import format_lines, load_vectors
from tokenloom.operators.token_runs import encode_corpus
from tokenloom.operators.token_vectors import train_token_vectors
from tokenloom.runtime import scratch_scope
from tokenloom.settings import (
    DEFAULT_FORMAT,
    DEFAULT_VECTORS,
    ExampleFormat,
    VectorSettings,
)
from tokenloom.sources.commits import CommitLog
from tokenloom.sources.text_files import read_corpus, read_embedding_lines


@scratch_scope()
def run_embed_job(
    spark: SparkSession,
    corpus_path: str,
    output_path: str,
    fmt: ExampleFormat = DEFAULT_FORMAT,
    settings: VectorSettings = DEFAULT_VECTORS,
) -> DataFrame:
    """Run the ``embed`` command: train a vector per corpus token and write the embedding file.

    Tokenization matches the ``data`` command for the same format. ``data`` and ``generate`` accept
    ``output_path`` as their embedding file. An existing file is replaced only after the new one is
    read back with no invalid lines. Returns ``(token_id, n_occurrences, vector)``, read back from
    the ``tokens`` table written alongside the file.
    """
    fmt = pin_vocabulary(fmt)
    validate_paths(spark, [corpus_path], [output_path])
    runs = encode_corpus(
        read_corpus(spark, corpus_path), replace(fmt, window=settings.reach)
    )
    trained_vectors = train_token_vectors(runs, fmt, settings)
    entries = with_pieces(trained_vectors, vocabulary_of(fmt)).withColumnRenamed(
        "piece", "word"
    )
    with CommitLog(spark, output_path).commit(format="text") as commit:
        # File size is bounded by the vocabulary, so a single task writes it, sorted by token ID.
        sorted_entries = entries.repartition(1).sortWithinPartitions("token_id")
        format_lines(sorted_entries).write.text(commit.path())
        lines = read_embedding_lines(spark, commit.path())
        loaded = load_vectors(lines, fmt.embedding_width, strict=True).select(
            "token_id", "vector"
        )
        tokens = trained_vectors.drop("vector").join(loaded, "token_id")
        tokens.write.parquet(commit.path("tokens"))
    return spark.read.schema(tokens.schema).parquet(commit.path("tokens"))
