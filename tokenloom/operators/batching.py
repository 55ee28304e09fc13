"""Group each shard's consecutive examples into minibatches, where only the last may be partial."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, shiftright

from tokenloom.operators.copies import deduplicate_within_batches
from tokenloom.operators.lookup import Lookup
from tokenloom.operators.numbering import ROW_INDEX_IN_PARTITION, exclusive_prefix_sum
from tokenloom.operators.windows import sliding_windows
from tokenloom.runtime import get_positive_int_conf, get_num_partitions
from tokenloom.settings import (
    DEFAULT_FORMAT,
    DEFAULT_STORED_BATCH_SIZE,
    require_at_least,
)

SHARD_COUNT_SETTING = "spark.tokenloom.batchShards"
MIN_SHARDS = 16

# Number of examples a task writes to one file: about 200 MB in the standard format.
EXAMPLES_PER_FILE_SETTING = "spark.tokenloom.examplesPerFile"
DEFAULT_EXAMPLES_PER_FILE = 2**20

# Examples whose ids differ only in this many low bits form a span, which is numbered by one task.
_ID_SPAN_BITS = 16
# Spans that differ only in this many low bits form a range, whose span sizes one task sums.
_SPAN_RANGE_BITS = 24


def get_examples_per_file(spark: SparkSession) -> int:
    """Return the configured target number of examples per output file."""
    return get_positive_int_conf(
        spark, EXAMPLES_PER_FILE_SETTING, DEFAULT_EXAMPLES_PER_FILE
    )


def get_shard_count(spark: SparkSession) -> int:
    """Return the configured shard count. Defaults to one per task, but at least ``MIN_SHARDS``."""
    return get_positive_int_conf(
        spark, SHARD_COUNT_SETTING, max(MIN_SHARDS, get_num_partitions(spark))
    )


def batch_windows(
    sequences: DataFrame,
    shards: int,
    window: int = DEFAULT_FORMAT.window,
    batch_size: int = DEFAULT_STORED_BATCH_SIZE,
) -> DataFrame:
    """Return the windows of ``(seq_id, tokens)`` with ``shard_no``, ``batch_no``, ``batch_slot``.

    Sequences are hash-partitioned into shards and ordered by id. Windows are only built after the
    shuffle, so one row per sequence is shuffled and sorted instead of one per window.
    """
    require_at_least(1, shards=shards, batch_size=batch_size)
    shard_window = Window.partitionBy("shard_no").orderBy("seq_id")
    with_offsets = (
        sequences.filter(f"size(tokens) > {window}")
        .selectExpr(
            "seq_id", "tokens", f"int(pmod(xxhash64(seq_id), {shards})) AS shard_no"
        )
        .withColumn(
            "before",
            exclusive_prefix_sum(expr(f"size(tokens) - {window}"), shard_window),
        )
    )
    return sliding_windows(
        with_offsets, ["seq_id", "shard_no", "before"], window
    ).selectExpr(
        "seq_id",
        "pos",
        "context",
        "target",
        "shard_no",
        f"(before + pos) div {batch_size} AS batch_no",
        f"int((before + pos) % {batch_size}) AS batch_slot",
    )


def batch_by_example_id(
    examples: DataFrame, batch_size: int = DEFAULT_STORED_BATCH_SIZE
) -> DataFrame:
    """Deduplicate examples and assign ``batch_no`` per ``shard_id`` in ``example_id`` order.

    Each id span's offset is a prefix sum over counts that need only the key columns, so the
    features are shuffled once and nothing is materialized. Rows are partially deduplicated before
    that shuffle.
    """
    require_at_least(1, batch_size=batch_size)
    span_keys = ["shard_id", "_id_span"]
    range_keys = ["shard_id", "_range"]
    with_span = examples.withColumn("_id_span", shiftright("example_id", _ID_SPAN_BITS))
    spans = with_span.groupBy(*span_keys).agg(expr("count(DISTINCT example_id) AS _n"))
    spans = spans.withColumn("_range", shiftright("_id_span", _SPAN_RANGE_BITS))
    range_offset = exclusive_prefix_sum(
        "_n", Window.partitionBy("shard_id").orderBy("_range")
    )
    offset_in_range = exclusive_prefix_sum(
        "_n", Window.partitionBy(*range_keys).orderBy("_id_span")
    )
    ranges = spans.groupBy(*range_keys).agg(F.sum("_n").alias("_n"))
    ranges = ranges.select(*range_keys, range_offset.alias("_before"))
    span_offsets = spans.join(ranges, range_keys, "left").select(
        *span_keys, (col("_before") + offset_in_range).alias("_start")
    )
    row_number_in_span = row_number().over(
        Window.partitionBy(*span_keys).orderBy("example_id")
    )
    return (
        deduplicate_within_batches(with_span, "shard_id", "example_id")
        .repartition(*span_keys)
        .dropDuplicates([*span_keys, "example_id"])
        .withColumn("_in_span", row_number_in_span - 1)
        .join(span_offsets, span_keys, "left")
        .selectExpr(
            *examples.columns, f"(_start + _in_span) div {batch_size} AS batch_no"
        )
    )


def batch_by_task(
    examples: DataFrame,
    first_shard: int = 0,
    batch_size: int = DEFAULT_STORED_BATCH_SIZE,
) -> DataFrame:
    """Add ``shard_id`` and ``batch_no`` without a shuffle, using one shard per partition.

    The numbering is not deterministic across executions, so write the result immediately.
    """
    require_at_least(1, batch_size=batch_size)
    return examples.selectExpr(
        "*",
        f"{first_shard}L + spark_partition_id() AS shard_id",
        f"{ROW_INDEX_IN_PARTITION} div {batch_size} AS batch_no",
    )


def batch_in_shards(
    examples: DataFrame,
    keys: Sequence[str],
    batch_size: int = DEFAULT_STORED_BATCH_SIZE,
    group_by: Sequence[str] = (),
    existing_batches: DataFrame | None = None,
) -> DataFrame:
    """Add ``batch_no`` to examples that have unique ``keys`` and a ``shard_id``.

    Each shard's examples are grouped by ``group_by``, and only a group's last batch may be partial.
    Batch numbers continue from the shard's preceding groups and its ``existing_batches``. A group
    too large for one file is salted into hash buckets so that it is spread across tasks.
    """
    require_at_least(1, batch_size=batch_size)
    spark = examples.sparkSession
    group_keys = ["shard_id", *group_by]
    bucket_keys = [*group_keys, "_piece"]
    group_hash = f"xxhash64({', '.join(group_keys)})"
    bucket_count = expr(f"ceil(count(*) / {get_examples_per_file(spark)}) AS _pieces")
    large_groups = (
        examples.groupBy(expr(group_hash).alias("_lot"))
        .agg(bucket_count)
        .filter("_pieces > 1")
    )
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), nvl(_pieces, 1)) AS _piece"
    salted = (
        Lookup.stored(large_groups, "_lot")
        .join(examples, group_hash, keys)
        .selectExpr("*", bucket_expr)
    )

    group_window = Window.partitionBy(*group_keys).orderBy("_piece")
    shard_window = Window.partitionBy("shard_id").orderBy(*group_by, "_piece")
    prior_batch_count = expr(f"ceil(_start / {batch_size})")
    new_batch_count = expr(f"ceil((_start + count) / {batch_size})") - prior_batch_count
    buckets = (
        salted.groupBy(*bucket_keys)
        .count()
        .repartition("shard_id")
        .withColumn("_start", exclusive_prefix_sum("count", group_window))
        .withColumn(
            "_first",
            exclusive_prefix_sum(new_batch_count, shard_window) - prior_batch_count,
        )
    )
    if existing_batches is not None:
        batch_offsets = existing_batches.groupBy("shard_id").agg(
            expr("max(batch_no) + 1 AS _taken")
        )
        buckets = buckets.join(batch_offsets, "shard_id", "left")
        buckets = buckets.withColumn("_first", expr("_first + nvl(_taken, 0)"))
    index_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(*keys)) - 1
    )
    return (
        salted.repartition(get_num_partitions(spark), *bucket_keys)
        .join(buckets.hint("shuffle_hash"), bucket_keys, "left")
        .withColumn("_place", col("_start") + index_in_bucket)
        .selectExpr(*examples.columns, f"_first + _place div {batch_size} AS batch_no")
    )


def build_batch_manifest(examples: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(shard_id, batch_no, *extra_cols, n_examples)`` for every batch."""
    batches = examples.groupBy("shard_id", "batch_no", *extra_cols)
    return batches.agg(expr("int(count(*)) AS n_examples"))
