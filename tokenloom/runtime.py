"""Spark session utilities for parallelism, scratch storage and shipping code to executors."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokenloom.filesystem import HadoopPath, OwnFolder
from tokenloom.settings import require_at_least

Batches = Iterator[pa.RecordBatch]

# A table up to this size can be processed by a single task without causing a straggler.
ONE_TASK_BYTES = 64 * 2**20

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides, leaving the original session unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Keys outside the "spark." namespace are filesystem options, such as credentials.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_positive_int_conf(spark: SparkSession, name: str, default: int) -> int:
    """Read the session config ``name`` as a positive integer, using ``default`` if it is unset."""
    value = int(spark.conf.get(name, str(default)))
    require_at_least(1, **{name: value})
    return value


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_num_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a CPU-bound stage, with at least one per core.

    Spark's default of 200 partitions is ignored in local mode, where it would only add overhead.
    """
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = (
        spark.conf.get(conf_key, "1") if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(int(n_partitions), spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition evenly by unique ``keys`` before work that costs far more than a shuffle.

    Adaptive query execution sizes partitions by bytes, which leaves cores idle when a 200-byte row
    requires a million multiplications.
    """
    return df.repartition(get_num_partitions(df.sparkSession), xxhash64(*keys))


def deduplicate_and_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` and distribute the rows across cores in a single shuffle.

    Map-side partial aggregation prevents skew from hot keys. A table small enough for one task
    does not need that step, but does need an explicit partition count; see ``repartition_by_keys``.
    """
    if df.isStreaming or estimate_size_bytes(df) > ONE_TASK_BYTES:
        return df.dropDuplicates(list(keys))
    return df.repartition(get_num_partitions(df.sparkSession), *keys).dropDuplicates(
        list(keys)
    )


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` only if there are too few input files to use all cores."""
    if len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return repartition_by_keys(df, *keys)


@contextmanager
def alongside(
    spark: SparkSession, *jobs: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run independent ``jobs`` concurrently with the block so small jobs don't leave cores idle.

    On exit, wait for all jobs to finish and raise if any of them failed.
    """
    with ThreadPoolExecutor() as pool:
        # Each wrapper has its own copy of the local properties, where Spark tracks the active query.
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), job)
            for job in jobs
        ]
        yield futures
    for future in futures:
        future.result()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate; sources of unknown size are treated as very large."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checksum(df: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum of the rows."""
    row_hash = xxhash64(*df.columns).cast("decimal(20, 0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return n_rows, f"{n_rows}:{int(hash_sum or 0) % 2**64:016x}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = Path(tempfile.gettempdir()).as_uri()
    folder = HadoopPath(spark, base_dir).create_folder(
        f"tokenloom-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a path in a new scratch folder, for output that only this application reads."""
    folder = create_scratch_folder(spark, purpose)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return f"{folder}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch data that this thread creates within a block or decorated function.

    Applies to ``create_scratch_path`` and ``materialize``. Results must be written elsewhere before
    the scope exits. On error, the tables are retained until the application exits, because tasks
    may still be using them.
    """
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
    for folder in folders:
        folder.remove()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch table that survives executor loss, and read it back."""
    location = create_scratch_path(df.sparkSession, purpose)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def observe_metrics(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, Callable[[], list]]:
    """Return ``df`` with SQL aggregates observed, and a function to fetch them after the write.

    The metrics need no extra pass over the data. Do not shuffle the returned DataFrame before
    writing it: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    names = [f"value{index}" for index in range(len(agg_exprs))]
    metrics = [expr(agg_expr).alias(name) for agg_expr, name in zip(agg_exprs, names)]
    return df.observe(observation, *metrics), lambda: list(
        map(observation.get.get, names)
    )


def materialize_with_metrics(
    df: DataFrame, purpose: str, *agg_exprs: str, keep: str = "true"
) -> tuple[DataFrame, list]:
    """Materialize the rows matching the ``keep`` predicate, collecting metrics over all rows."""
    observed_df, get_metrics = observe_metrics(df, *agg_exprs)
    return materialize(observed_df.where(keep), purpose), get_metrics()


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), parts)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame without launching tasks; keys not in ``schema`` are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark context."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was already shipped as an archive via --py-files.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = (
        create_scratch_folder(spark, "code") / f"tokenloom-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _shipped_contexts.add(sc)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as a vectorized UDF over Arrow arrays.

    The UDF is marked nondeterministic only to stop the optimizer from duplicating the expensive
    call during predicate pushdown.
    """
    ship_package(SparkSession.active())
    return arrow_udf(func, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the workers, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
