"""Queries over the step logs and worker parameters of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators import replicas, step_log
from tokenloom.runtime import create_scratch_path
from tokenloom.sources.commits import commit_overwrite
from tokenloom.sources.tables import read_table


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loss at every tenth step."""
    return step_log.loss_curve(read_table(spark, data_dir, "training_steps"))


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and final-round loss per epoch, and flag epochs that diverged."""
    return step_log.epoch_losses(read_table(spark, data_dir, "training_steps"))


def training_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and throughput of each epoch."""
    return step_log.epoch_timing(read_table(spark, data_dir, "training_steps"))


def round_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the slowest worker, idle time and retry time for each averaging round."""
    return step_log.round_stragglers(read_table(spark, data_dir, "training_steps"))


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-run summary metrics as JSON Lines and read them back."""
    summaries = step_log.run_summaries(read_table(spark, data_dir, "training_steps"))
    return commit_overwrite(
        summaries, create_scratch_path(spark, "run-reports"), "json"
    )


def parameter_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weights and optimizer moments element-wise across workers."""
    return replicas.average_replicas(read_table(spark, data_dir, "replica_params"))


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each worker's drift from the mean weights to help tune the averaging frequency."""
    return replicas.replica_drift(read_table(spark, data_dir, "replica_params"))
