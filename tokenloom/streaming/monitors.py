"""Streaming aggregations over event-time windows, each upserted into a ``KeyedTable``.

Windows are aligned to UTC. Input rows are deduplicated, and late rows update their window's result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from tokenloom.model.network import Model
from tokenloom.operators.copies import deduplicate_by_keys
from tokenloom.operators.embeddings import Embeddings
from tokenloom.operators.evaluation import metric_aggregates, score_examples
from tokenloom.operators.examples import deduplicate_examples, is_valid
from tokenloom.operators.step_log import ENTRY_KEYS, has_diverged, weighted_loss
from tokenloom.operators.windows import valid_sequences
from tokenloom.streaming.sinks import start_upserts


def monitor_loss(
    step_log: DataFrame, location: str, available_now: bool = False
) -> StreamingQuery:
    """Track steps, retries, loss and divergence per run and minute from a streaming step log."""
    minute_metrics = (
        deduplicate_by_keys(step_log, *ENTRY_KEYS)
        .groupBy(
            "run_id", _period_start("finished_at", "1 minute").alias("minute_start")
        )
        .agg(
            expr("count(*) AS n_steps"),
            expr("count_if(attempt > 0) AS n_retried"),
            weighted_loss().alias("loss"),
            has_diverged().alias("diverged"),
        )
    )
    return start_upserts(
        minute_metrics, location, ["run_id", "minute_start"], available_now
    )


def monitor_model(
    examples: DataFrame, model: Model, location: str, available_now: bool = False
) -> StreamingQuery:
    """Track hourly model loss, accuracy and invalid example counts from a stream of examples."""
    valid_features = when(is_valid(model.fmt), col("features"))
    hourly_metrics = (
        score_examples(
            deduplicate_examples(examples).withColumn("features", valid_features), model
        )
        .groupBy(_period_start("exported_at", "1 hour").alias("hour_start"))
        .agg(*metric_aggregates(), expr("count_if(prediction IS NULL) AS n_rejected"))
        .select(
            "hour_start", "n_examples", "n_rejected", "n_correct", "accuracy", "loss"
        )
    )
    return start_upserts(hourly_metrics, location, ["hour_start"], available_now)


def monitor_embedding_misses(
    sequences: DataFrame,
    embeddings: Embeddings,
    location: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Track out-of-vocabulary token counts per feed and day from a stream of sequences."""
    # Exploding yields one row per token, or one for an empty sequence; count sequences by first row.
    tokens = valid_sequences(sequences).select(
        "seq_id",
        expr("coalesce(feed, '') AS feed"),
        _period_start("created_at", "1 day").alias("day_start"),
        "tokens",
    )
    exploded_tokens = tokens.selectExpr(
        "*", "posexplode_outer(tokens) AS (token_idx, token_id)"
    )
    daily_metrics = (
        embeddings.materialized()
        .find(exploded_tokens, ["seq_id", "token_idx"])
        .groupBy("feed", "day_start")
        .agg(
            expr("count_if(coalesce(token_idx, 0) = 0) AS n_sequences"),
            expr("count(token_id) AS n_tokens"),
            expr("count_if(token_id IS NOT NULL AND is_oov) AS n_missing"),
        )
        .selectExpr("*", "try_divide(n_missing, n_tokens) AS missing_share")
    )
    return start_upserts(daily_metrics, location, ["feed", "day_start"], available_now)


def _period_start(timestamp_col: str, duration: str) -> Column:
    return window(timestamp_col, duration)["start"]
