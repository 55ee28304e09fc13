"""Validation and profiling of stored examples ``(example_id, shard_id, features, label)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    stddev_pop,
    when,
)

from tokenloom.functions.arrays import absolute_sum, all_finite, finite_or_null
from tokenloom.functions.vectors import dense_one_hot, one_hot
from tokenloom.operators.copies import deduplicate_by_keys
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat

REJECTION_REASONS = ("bad_width", "bad_value", "bad_label")


def has_valid_width(fmt: ExampleFormat) -> Column:
    return expr(f"array_size(features) <=> {fmt.input_size}")


def has_valid_label(fmt: ExampleFormat) -> Column:
    return expr(f"label IS NOT NULL AND label >= 0 AND label < {fmt.class_count}")


def is_valid(fmt: ExampleFormat = DEFAULT_FORMAT) -> Column:
    """Return whether an example has a valid label and finite features of the expected width."""
    return has_valid_label(fmt) & has_valid_width(fmt) & all_finite(col("features"))


def rejection_reason(fmt: ExampleFormat = DEFAULT_FORMAT) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies, or null for a valid example."""
    return (
        when(~has_valid_width(fmt), "bad_width")
        .when(~all_finite(col("features")), "bad_value")
        .when(~has_valid_label(fmt), "bad_label")
    )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one row per ``example_id``."""
    return deduplicate_by_keys(examples, "example_id")


def valid_examples(
    examples: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the valid examples, deduplicated by ``example_id``."""
    return deduplicate_examples(examples.filter(is_valid(fmt)))


def rejected_examples(
    examples: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the invalid examples with a ``reason`` column, deduplicated by ``example_id``."""
    with_reason = examples.withColumn("reason", rejection_reason(fmt))
    return deduplicate_examples(with_reason.filter("reason IS NOT NULL"))


def checksum_aggregates(fmt: ExampleFormat = DEFAULT_FORMAT) -> list[Column]:
    """Return the ``label_sum`` and ``feature_sum`` checksums used to reconcile dataset copies."""
    return [
        F.sum("label").alias("label_sum"),
        F.sum(absolute_sum("features", fmt.input_size)).alias("feature_sum"),
    ]


def shard_quality_counts(
    examples: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count total rows, duplicates, rejected examples by reason and valid examples per shard.

    Features are validated during the scan, so they are never shuffled.
    """
    by_example = examples.groupBy(
        "shard_id", "example_id", rejection_reason(fmt).alias("problem")
    )
    return (
        by_example.agg(count("*").alias("n_copies"))
        .groupBy("shard_id")
        .agg(
            expr("sum(n_copies) AS n_rows"),
            expr("sum(n_copies - 1) AS n_repeats"),
            *[
                expr(f"count_if(problem = '{name}') AS n_{name}")
                for name in REJECTION_REASONS
            ],
            expr("count_if(problem IS NULL) AS n_valid"),
        )
    )


def feature_profile(
    examples: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Compute per-feature counts, mean, stddev, min and max over examples with a valid width."""
    width = fmt.embedding_width
    value = finite_or_null(col("value"))
    return (
        deduplicate_examples(examples.filter(has_valid_width(fmt)))
        .selectExpr("posexplode(features) AS (place, value)")
        .selectExpr(
            f"int(place div {width}) AS slot", f"place % {width} AS element_no", "value"
        )
        .groupBy("slot", "element_no")
        .agg(
            count(value).alias("n_values"),
            count_if(isnull(value)).alias("n_bad"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def label_vectors(
    examples: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT, dense: bool = False
) -> DataFrame:
    """Return ``(example_id, label_vector)`` for every example with a valid label.

    The one-hot vector is sparse by default. Set ``dense`` to get all ``class_count`` elements.
    """
    labels = deduplicate_examples(
        examples.filter(has_valid_label(fmt)).select("example_id", "label")
    )
    vector = (dense_one_hot if dense else one_hot)(col("label"), fmt.class_count)
    return labels.select("example_id", vector.alias("label_vector"))
