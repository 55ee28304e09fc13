"""Job that compacts a training set's small deliveries into full batches in fewer files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tokenloom.filesystem import validate_paths
from tokenloom.operators.examples import checksum_aggregates
from tokenloom.sources.training_sets import TrainingSet


def run_compact_job(spark: SparkSession, path: str) -> list[str]:
    """Run the ``compact`` command and return the directories that new readers no longer need.

    Earlier runs wrote these directories, so deleting them is left to the training set's owner.
    """
    validate_paths(spark, [path], [])
    training_set = TrainingSet(spark, path)
    training_set.compact()
    return training_set.obsolete_folders()


def compact_and_compare(training_set: TrainingSet) -> DataFrame:
    """Compact a shard-preserving training set, delete replaced data and return per-shard stats.

    ``n_deliveries`` and ``batches_before`` come from the batch manifest before compaction.
    ``batches_after``, ``n_examples`` and the checksums come from reading back the compacted data.
    """
    manifest = training_set.batches(with_delivery=True)
    training_set.compact()
    training_set.remove_replaced()
    stats_before = manifest.groupBy("shard_id").agg(
        expr("count(DISTINCT delivery) AS n_deliveries"),
        expr("count(*) AS batches_before"),
    )
    checksum_exprs = checksum_aggregates(training_set.finished_build().fmt)
    batches = training_set.read().groupBy("shard_id", "batch_no")
    stats_after = (
        batches.agg(expr("count(*) AS n_examples"), *checksum_exprs)
        .groupBy("shard_id")
        .agg(
            expr("count(*) AS batches_after"),
            *(
                F.sum(name).alias(name)
                for name in ("n_examples", "label_sum", "feature_sum")
            ),
        )
    )
    return stats_before.join(stats_after, "shard_id")
