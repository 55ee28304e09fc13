"""Read tables as streams and write each micro-batch exactly once.

No job sets a watermark, so late rows are never dropped. The trade-off is that state grows with the
number of keys, so it is kept on disk in RocksDB rather than on the executor heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tokenloom.sources.commits import CommitLog
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.sources.tables import SCHEMAS

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def start_sink(
    stream: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, int], None],
    available_now: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, batch_id)`` on each micro-batch's updated rows.

    ``write_batch`` must make one commit to ``location`` that records ``batch_id``; a batch replayed
    after that commit is skipped. The checkpoint is stored in the same location, so a restarted
    query resumes where it stopped. With ``available_now``, the query terminates after processing
    all available input.
    """
    spark = stream.sparkSession
    commit_log = CommitLog(spark, location)

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        latest_commit = commit_log.latest()
        if latest_commit and latest_commit.info.get("batch_id") == batch_id:
            # A replayed batch must still run so that Spark commits its state store updates.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_if_uncommitted)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _use_state_store_defaults(spark):
        return writer.option("checkpointLocation", f"{commit_log.root}/_stream").start()


def start_upserts(
    stream: DataFrame, location: str, keys: Sequence[str], available_now: bool = False
) -> StreamingQuery:
    """Upsert a streaming aggregate by ``keys`` into the ``KeyedTable`` at ``location``."""
    table = KeyedTable(stream.sparkSession, location)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, keys, batch_id=batch_id)

    return start_sink(stream, location, upsert_batch, available_now)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
