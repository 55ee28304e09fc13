"""Reports on the training step log, which has one entry per worker, step and attempt.

A step is *valid* if its loss is finite and its batch is non-empty. Unless stated otherwise, only
the latest attempt of each step is included.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from tokenloom.functions.arrays import is_finite
from tokenloom.settings import DEFAULT_TRAINING

STEP_KEYS = ["run_id", "worker_no", "step_no"]
ENTRY_KEYS = [*STEP_KEYS, "attempt"]

_FIRST_START_EXPR = (
    "min(unix_micros(finished_at) - 1000D * coalesce(wall_ms, 0)) AS first_micros"
)
_LAST_FINISH_EXPR = "max(unix_micros(finished_at)) AS last_micros"
_ELAPSED_MS_EXPR = "(max(last_micros) - min(first_micros)) / 1000"


def valid_step_rows() -> Column:
    """Return the batch size of a valid step, or null for an invalid one."""
    return when(is_finite(col("loss")) & expr("batch_rows > 0"), col("batch_rows"))


def weighted_loss() -> Column:
    """Return the mean loss per example over a group's valid steps, or null if it has none."""
    batch_size = valid_step_rows()
    return F.sum(col("loss") * batch_size) / F.sum(batch_size)


def has_diverged() -> Column:
    """Return whether a group has a NaN or infinite loss. Null losses do not count as divergence."""
    return bool_or(isnotnull("loss") & ~is_finite(col("loss")))


def get_latest_attempts(log: DataFrame) -> DataFrame:
    """Return one row per step, taken from its latest attempt."""
    columns = [name for name in log.columns if name not in ENTRY_KEYS]
    return log.groupBy(*STEP_KEYS).agg(
        *[expr(f"max_by({c}, attempt) AS {c}") for c in columns]
    )


def loss_curve(
    log: DataFrame, step_interval: int = DEFAULT_TRAINING.log_every
) -> DataFrame:
    """Compute each run's loss across all workers at every multiple of ``step_interval``."""
    return (
        get_latest_attempts(log.filter(f"step_no % {step_interval} = 0"))
        .groupBy("run_id", "step_no")
        .agg(
            expr("int(count(*)) AS n_workers"),
            count_if(isnull(valid_step_rows())).cast("int").alias("n_unusable"),
            F.sum(zeroifnull(valid_step_rows())).alias("n_examples"),
            weighted_loss().alias("loss"),
        )
    )


def epoch_losses(log: DataFrame) -> DataFrame:
    """Compute mean loss, final-round loss, loss change and a divergence flag per run and epoch."""
    rounds = (
        get_latest_attempts(log)
        .groupBy("run_id", "epoch_no", "round_no")
        .agg(
            weighted_loss().alias("loss"),
            F.sum(valid_step_rows()).alias("n_examples"),
            has_diverged().alias("diverged"),
        )
    )
    epochs = rounds.groupBy("run_id", "epoch_no").agg(
        expr("sum(loss * n_examples) / sum(n_examples) AS mean_loss"),
        expr("max_by(loss, round_no) AS closing_loss"),
        expr("bool_or(diverged) AS diverged"),
    )
    previous_epoch = (
        Window.partitionBy("run_id").orderBy("epoch_no").rangeBetween(-1, -1)
    )
    delta = col("mean_loss") - F.max("mean_loss").over(previous_epoch)
    return epochs.select(
        "run_id",
        "epoch_no",
        "mean_loss",
        "closing_loss",
        delta.alias("loss_change"),
        "diverged",
    )


def epoch_timing(log: DataFrame) -> DataFrame:
    """Compute workload counts, total worker time, elapsed time and throughput per run and epoch."""
    rounds = (
        get_latest_attempts(log)
        .groupBy("run_id", "epoch_no", "round_no")
        .agg(
            expr("count(*) AS n_steps"),
            expr("sum(coalesce(batch_rows, 0)) AS n_examples"),
            expr("sum(coalesce(wall_ms, 0)) AS busy_ms"),
            expr(_FIRST_START_EXPR),
            expr(_LAST_FINISH_EXPR),
        )
    )
    epochs = rounds.groupBy("run_id", "epoch_no").agg(
        expr("int(count(*)) AS n_rounds"),
        expr("sum(n_steps) AS n_steps"),
        expr("sum(n_examples) AS n_examples"),
        expr("sum(busy_ms) AS busy_ms"),
        expr(f"{_ELAPSED_MS_EXPR} AS elapsed_ms"),
    )
    throughput = "if(elapsed_ms > 0, 1000D * n_examples / elapsed_ms, NULL)"
    return epochs.selectExpr("*", f"{throughput} AS examples_per_second")


def run_summaries(log: DataFrame) -> DataFrame:
    """Summarize each run's size, learning rate, mean epoch duration and final-round loss."""
    levels = ["worker_no", "epoch_no", "round_no"]
    # Aggregate by worker, by epoch and by round in one pass. The other two level columns are null.
    subtotals = (
        get_latest_attempts(log)
        .groupingSets([["run_id", level] for level in levels], "run_id", *levels)
        .agg(
            expr("count(*) AS n_steps"),
            expr("max(learning_rate) AS learning_rate"),
            expr(_FIRST_START_EXPR),
            expr(_LAST_FINISH_EXPR),
            weighted_loss().alias("loss"),
        )
    )
    return subtotals.groupBy("run_id").agg(
        expr("int(count(worker_no)) AS n_workers"),
        expr("int(count(epoch_no)) AS n_epochs"),
        expr("int(count(round_no)) AS n_rounds"),
        expr("sum(n_steps) FILTER (WHERE round_no IS NOT NULL) AS n_steps"),
        expr("max(learning_rate) AS learning_rate"),
        expr(f"{_ELAPSED_MS_EXPR} / count(epoch_no) AS epoch_ms"),
        expr("max_by(loss, round_no) AS training_loss"),
    )


def round_stragglers(log: DataFrame) -> DataFrame:
    """Report the slowest worker, idle time and retry time per run and round, over all attempts."""
    was_retried = col("attempt") < F.max("attempt").over(Window.partitionBy(*STEP_KEYS))
    worker_times = (
        log.dropDuplicates(ENTRY_KEYS)
        .withColumns({"wall_ms": zeroifnull("wall_ms"), "was_retried": was_retried})
        .groupBy("run_id", "round_no", "worker_no")
        .agg(
            expr("sum(wall_ms) AS busy_ms"),
            expr("sum(if(was_retried, wall_ms, 0)) AS lost_ms"),
        )
    )
    return worker_times.groupBy("run_id", "round_no").agg(
        expr("int(count(*)) AS n_workers"),
        expr("min_by(worker_no, struct(-busy_ms, worker_no)) AS slowest_worker"),
        expr("max(busy_ms) AS slowest_ms"),
        expr("max(busy_ms) * count(*) - sum(busy_ms) AS idle_ms"),
        expr("sum(lost_ms) AS retry_ms"),
    )
