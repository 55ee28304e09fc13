"""Test helpers for comparing results and inspecting query plans and stage metrics."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tokenloom.runtime import create_local_df


def local_session() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a fractional UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_df(
    spark: SparkSession, values: Iterable[Sequence], schema: str
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in values), schema
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(
        map(
            _normalize_value, rows(actual) if isinstance(actual, DataFrame) else actual
        ),
        key=_sort_key,
    )
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right)
        assert all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` returns in DuckDB."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(rows(actual), rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def track_rows_read(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that returns the number of rows read from files by jobs in the block."""
    return stage_total(spark, lambda stage: stage.inputRecords())


def track_bytes_collected(
    spark: SparkSession, group: str | None = None
) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that returns the total task result bytes for the block's job ``group``."""
    return stage_total(spark, lambda stage: stage.resultSize(), group)


@contextmanager
def stage_total(
    spark: SparkSession, get_metric: Callable[..., int], group: str | None = None
) -> Iterator[Callable[[], int]]:
    """Yield a function that sums ``get_metric`` over the stages of the block's job ``group``."""
    sc, group = spark.sparkContext, group or uuid.uuid4().hex

    def get_total() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            get_metric(status_store.lastStageAttempt(stage_id))
            for stage_id in stage_ids
        )

    sc.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield get_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return [*exact_values, repr(row)]


def _close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
