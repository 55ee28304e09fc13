"""Queries that derive sliding windows, labels and minibatches from token sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tokenloom.functions.arrays import format_ids
from tokenloom.functions.vectors import token_to_label
from tokenloom.operators.batching import batch_windows, get_shard_count
from tokenloom.operators.corpus_stats import accuracy_ceiling
from tokenloom.operators.windows import with_fixed_length_context
from tokenloom.queries.inputs import read_sequence_windows, read_sequences
from tokenloom.settings import DEFAULT_FORMAT
from tokenloom.sources.tables import read_table


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every context window of each sequence with its next-token target."""
    return read_sequence_windows(spark, data_dir).withColumn(
        "context", format_ids("context")
    )


def context_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate or pad each sequence to the context length."""
    sequences_df = read_table(spark, data_dir, "token_sequences").select(
        "seq_id", "tokens"
    )
    # Truncate before deduplicating so that only a few ids per sequence are shuffled.
    return (
        with_fixed_length_context(sequences_df)
        .distinct()
        .withColumn("context", format_ids("context"))
    )


def label_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each window with its target id modulo the class count, and flag ids that wrapped."""
    label = token_to_label(col("target"), DEFAULT_FORMAT.class_count)
    labelled_df = read_sequence_windows(spark, data_dir).withColumn("label", label)
    return labelled_df.selectExpr(
        "seq_id", "pos", "target", "label", "label != target AS is_folded"
    )


def minibatch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window a shard, a minibatch and a position within that minibatch."""
    return batch_windows(read_sequences(spark, data_dir), get_shard_count(spark)).drop(
        "context"
    )


def context_accuracy_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper bound on training accuracy per context length, as a model benchmark."""
    return accuracy_ceiling(read_sequence_windows(spark, data_dir))
