"""Queries for validating, profiling and exporting stored examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from tokenloom.functions.arrays import format_ids
from tokenloom.operators import examples
from tokenloom.operators.batching import batch_by_example_id
from tokenloom.operators.context_recovery import recover_contexts
from tokenloom.operators.embedding_file import load_vectors
from tokenloom.queries.inputs import read_examples_to_score
from tokenloom.runtime import create_scratch_path
from tokenloom.sources.commits import commit_overwrite
from tokenloom.sources.tables import read_table


def example_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid examples with rejection reasons and return quality counts per shard."""
    raw_df = read_table(spark, data_dir, "stored_examples")
    commit_overwrite(
        examples.rejected_examples(raw_df),
        create_scratch_path(spark, "rejected-examples"),
    )
    return examples.shard_quality_counts(raw_df)


def example_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid examples in minibatches, partitioned by shard, and return the batch manifest."""
    valid_df = read_table(spark, data_dir, "stored_examples").filter(
        examples.is_valid()
    )
    batched = batch_by_example_id(valid_df.drop("exported_at"))
    written = commit_overwrite(
        batched, create_scratch_path(spark, "batches"), partition_by="shard_id"
    )
    return written.groupBy("shard_id", "batch_no").agg(
        expr("int(count(*)) AS n_examples"),
        expr("min(example_id) AS first_example_id"),
        expr("max(example_id) AS last_example_id"),
        *examples.checksum_aggregates(),
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution to detect bad embeddings or missing positional terms."""
    return examples.feature_profile(read_table(spark, data_dir, "stored_examples"))


def recover_example_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover context tokens from valid examples' features, where the embedding file matches."""
    vectors = load_vectors(read_table(spark, data_dir, "embedding_lines"))
    valid_df = read_examples_to_score(spark, data_dir)
    return recover_contexts(valid_df, ["example_id"], vectors).select(
        "example_id",
        "label",
        format_ids("context").alias("context"),
        "n_unmatched",
        array_join("pieces", " ").alias("context_text"),
    )


def label_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each label as a sparse one-hot vector, then read back and summarize the vectors."""
    vectors = examples.label_vectors(read_table(spark, data_dir, "stored_examples"))
    return commit_overwrite(
        vectors, create_scratch_path(spark, "label-vectors")
    ).selectExpr(
        "example_id",
        "label_vector.size AS vector_size",
        "size(array_remove(label_vector.values, 0D)) AS n_nonzero",
        "label_vector.indices[0] AS hot_index",
        "label_vector.values[0] AS hot_value",
    )
