"""Averaging and drift metrics for the model replicas that workers output after each round.

Null and non-finite values are excluded rather than treated as 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, expr

from tokenloom.functions.arrays import finite_or_null

ROW_KEYS = ["run_id", "round_no", "tensor", "row_idx"]


def average_replicas(replicas: DataFrame) -> DataFrame:
    """Average weights and optimizer moments element-wise across workers, per round and tensor."""
    array_cols = ("weights", "adam_m", "adam_v")
    weight = finite_or_null(col("cell.weights"))
    return (
        _group_by_matrix_row(replicas)
        .selectExpr("*", "array_size(weights) AS n_weights")
        .withColumns({name: coalesce(name, array()) for name in array_cols})
        .selectExpr(
            "*", "posexplode(arrays_zip(weights, adam_m, adam_v)) AS (col_idx, cell)"
        )
        .groupBy(*ROW_KEYS, "col_idx")
        .agg(
            count(weight).cast("int").alias("n_workers"),
            avg(weight).alias("mean_weight"),
            avg(finite_or_null(col("cell.adam_m"))).alias("mean_m"),
            avg(finite_or_null(col("cell.adam_v"))).alias("mean_v"),
            F.max("n_weights").alias("longest"),
        )
        .filter("col_idx < longest")
        .drop("longest")
    )


def replica_drift(replicas: DataFrame) -> DataFrame:
    """Compute each worker's L2 distance and maximum deviation from the round's mean weights."""
    weight = finite_or_null(col("weight"))
    deviation = F.abs(
        weight - avg(weight).over(Window.partitionBy(*ROW_KEYS, "col_idx"))
    )
    return (
        _group_by_matrix_row(replicas)
        .selectExpr(
            *ROW_KEYS, "worker_no", "posexplode_outer(weights) AS (col_idx, weight)"
        )
        .withColumn("gap", deviation)
        .groupBy("run_id", "round_no", "worker_no")
        .agg(
            expr("count(gap) AS n_values"),
            expr("sqrt(sum(gap * gap)) AS distance"),
            expr("max(gap) AS max_gap"),
        )
    )


def _group_by_matrix_row(replicas: DataFrame) -> DataFrame:
    """Repartition by matrix row and deduplicate to one record per matrix row and worker.

    Rows are shuffled as compact arrays, so later per-element operations need no further shuffle.
    """
    return replicas.repartition(*ROW_KEYS).dropDuplicates([*ROW_KEYS, "worker_no"])
