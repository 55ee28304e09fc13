"""Queries that build, resume and incrementally refresh a stored training set from the corpus."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tokenloom.operators.examples import checksum_aggregates
from tokenloom.operators.token_runs import WINDOW_KEYS
from tokenloom.plans import dataset
from tokenloom.queries.features import feature_columns
from tokenloom.queries.inputs import read_embeddings
from tokenloom.runtime import create_scratch_path
from tokenloom.sources.tables import read_table, get_table_path

FIRST_BUILD_AT = datetime(2025, 3, 8, tzinfo=UTC)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``data`` job and return every stored example."""
    training_set = dataset.run_data_job(
        spark,
        get_table_path(data_dir, "corpus_lines"),
        get_table_path(data_dir, "embedding_lines"),
        create_scratch_path(spark, "training-set"),
    )
    return training_set.read().select(*WINDOW_KEYS, "label", *feature_columns())


def restart_training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a training set build halfway, resume it, and return per-file counts and checksums."""
    lines_df = read_table(spark, data_dir, "corpus_lines")
    embeddings = read_embeddings(spark, data_dir).materialized()
    location = create_scratch_path(spark, "training-set")
    dataset.build_training_set(lines_df, embeddings, location, parts=2, max_parts=1)
    examples_df = dataset.continue_build(spark, embeddings, location).read()
    totals_df = examples_df.groupBy("file_id").agg(
        expr("count(*) AS n_examples"),
        expr("count_if(pos = 0) AS n_sentences"),
        *checksum_aggregates()
    )
    return (
        lines_df.select("file_id")
        .distinct()
        .join(totals_df, "file_id", "left")
        .fillna(0)
    )


def refresh_training_set(
    spark: SparkSession, data_dir: str, first_build_at: datetime = FIRST_BUILD_AT
) -> DataFrame:
    """Build from lines that arrived before the cutoff, merge in the rest, and compare per file."""
    is_early = col("arrived_at") < first_build_at
    lines_df = read_table(spark, data_dir, "corpus_lines").withColumn(
        "is_early", is_early
    )
    early_df = lines_df.filter("is_early")
    late_df = lines_df.filter("NOT is_early")
    embeddings = read_embeddings(spark, data_dir).materialized()
    location = create_scratch_path(spark, "training-set")
    before_df = dataset.build_training_set(early_df, embeddings, location).read()
    after_df = dataset.refresh_training_set(
        early_df, late_df, embeddings, location
    ).read()

    outcome_expr = "if(every(is_early), 'kept', if(any(is_early), 'replaced', 'added'))"
    outcomes_df = lines_df.groupBy("file_id").agg(expr(outcome_expr).alias("outcome"))
    before_counts_df = before_df.groupBy("file_id").agg(
        expr("count(*) AS examples_before")
    )
    after_totals_df = after_df.groupBy("file_id").agg(
        expr("count(*) AS examples_after"), *checksum_aggregates()
    )
    return (
        outcomes_df.join(before_counts_df, "file_id", "left")
        .join(after_totals_df, "file_id", "left")
        .fillna(0)
    )
