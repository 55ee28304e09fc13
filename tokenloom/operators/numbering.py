"""Consecutive row numbering for groups that may be too large for one task.

Rows are numbered within partitions of bounded size (``_span``), then offset by the cumulative row
count of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tokenloom.operators.lookup import fits_broadcast
from tokenloom.runtime import materialize, create_local_df, get_num_partitions

# `monotonically_increasing_id` stores the row index within the partition in its lower 33 bits.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def exclusive_prefix_sum(value: Column | str, window_spec: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding), lit(0))


def number_in_key_order(
    df: DataFrame, group_col: str, order_col: str, name: str
) -> DataFrame:
    """Number each group's rows from 0 by ascending ``order_col``, regardless of gaps in its values.

    The sorted rows are materialized before numbering so that a task retry cannot renumber part of
    the result.
    """
    keys = [group_col, "_span"]
    ordered = df.repartitionByRange(group_col, order_col).sortWithinPartitions(
        group_col, order_col
    )
    id_cols = {"_span": spark_partition_id(), "_serial": monotonically_increasing_id()}
    indexed = materialize(ordered.withColumns(id_cols), "numbering")
    spans = indexed.groupBy(*keys).agg(
        expr("min(_serial) AS _first"), expr("count(*) AS _n")
    )
    rows_before = exclusive_prefix_sum(
        "_n", Window.partitionBy(group_col).orderBy("_span")
    )
    offsets = spans.select(*keys, (rows_before - col("_first")).alias("_shift"))
    if fits_broadcast(df.sparkSession, spans.count()):
        offsets = broadcast(offsets)
    row_number = (col("_serial") + col("_shift")).alias(name)
    return indexed.join(offsets, keys, "left").select(*df.columns, row_number)


def number_in_random_order(
    df: DataFrame, keys: Sequence[str], seed: int, name: str, predicate: str = "true"
) -> tuple[DataFrame, int, int]:
    """Number rows from 0 in a pseudorandom order determined by ``seed`` and the unique ``keys``.

    Returns the numbered rows matching the SQL ``predicate``, their count and the number of rows
    filtered out. The numbering is independent of the partitioning, and each output partition holds
    one contiguous range of row numbers.
    """
    spark = df.sparkSession
    num_partitions = get_num_partitions(spark)
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 32)
    hashed = df.withColumns(
        {
            "_draw": key_hash,
            "_span": shiftright(key_hash * num_partitions, 32).cast("int"),
        }
    )
    # One row per partition, which bounds the size of both this collect and the broadcast below.
    counts = (
        hashed.groupBy("_span").agg(count_if(expr(predicate)), count("*")).collect()
    )
    sizes = {span: n_matched for span, n_matched, _ in sorted(counts)}
    starts = accumulate(sizes.values(), initial=0)
    offset_rows = [
        {"_span": span, "_start": start} for span, start in zip(sizes, starts)
    ]
    offsets = create_local_df(spark, offset_rows, "_span int, _start long")
    local_row_number = F.row_number().over(
        Window.partitionBy("_span").orderBy("_draw", *keys)
    )
    numbered = (
        hashed.filter(predicate)
        .repartitionById(num_partitions, "_span")
        .join(broadcast(offsets), "_span")
        .select(*df.columns, (col("_start") + local_row_number - 1).alias(name))
    )
    return (
        numbered,
        sum(sizes.values()),
        sum(total - n_matched for _, n_matched, total in counts),
    )
