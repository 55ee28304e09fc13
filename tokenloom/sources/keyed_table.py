"""A stored table that supports upserts and deletes by key."""

import math
from collections.abc import Sequence
from concurrent.futures import Future
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, pmod, xxhash64

from tokenloom.filesystem import HadoopPath
from tokenloom.runtime import observe_metrics, get_positive_int_conf
from tokenloom.sources.commits import (
    COMPACTION_THRESHOLD,
    Commit,
    CommitLog,
    count_writes_to_compact,
)

# Upper bound on the average number of rows per bucket.
BUCKET_ROWS_CONF_KEY = "spark.tokenloom.bucketRows"
DEFAULT_BUCKET_ROWS = 2**20


class _WriteEntry(NamedTuple):
    number: int
    n_rows: int
    n_buckets: int = 1


class KeyedTable:
    """A merge-on-read table: upserts write deltas, and reads return the latest record per key.

    Writes are compacted according to ``count_writes_to_compact``, and the latest commit marker
    lists the live writes.

    If ``bucket_by`` (SQL expressions over the keys) is set, each write is split into hash buckets.
    The bucket count is a power of two that scales with the write's size, so bucket size stays
    roughly constant and the cost of a small ``fetch`` does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        compaction_threshold: int = COMPACTION_THRESHOLD,
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._log = CommitLog(spark, location)
        self._merge_after = compaction_threshold
        self._bucket_by = list(bucket_by)

    def exists(self) -> bool:
        return self._log.latest() is not None

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        delete_condition: str = "false",
        max_rows: int | None = None,
        after: Sequence[Future] = (),
        **metadata: Any,
    ) -> None:
        """Upsert ``df``, which must be unique on ``keys``.

        Rows matching the SQL predicate ``delete_condition`` delete their key instead. ``max_rows``
        is an upper bound on the row count that lets a bucketed table skip counting ``df``. Data is
        written immediately, but committed only once all futures in ``after`` have succeeded.
        """
        latest = self._log.latest()
        schema = df.schema.toDDL()
        self._require_same_buckets(latest)
        writes = _get_live_writes(latest)
        n_to_compact = count_writes_to_compact(
            [write.n_rows for write in writes], self._merge_after
        )
        retained = writes[: len(writes) - n_to_compact]
        to_compact = writes[len(writes) - n_to_compact :]
        n_buckets = self._bucket_count(df, max_rows, to_compact)
        layout = {"keys": list(keys), "schema": schema, "bucket_by": self._bucket_by}
        with self._log.commit(**layout, **metadata) as commit:
            metadata_cols = {
                "_version": lit(commit.number),
                "_deleted": expr(delete_condition),
            }
            versioned_df = df.withColumns(metadata_cols)
            if to_compact:
                existing_df = self._open(self._folders(to_compact), schema)
                versioned_df = _get_latest_records(
                    existing_df.unionByName(versioned_df), keys
                )
            if not retained:
                versioned_df = versioned_df.filter("NOT _deleted")
            n_rows = self._write(versioned_df, keys, n_buckets, commit.path())
            commit.info["live"] = [
                *retained,
                _WriteEntry(commit.number, n_rows, n_buckets),
            ]
            for future in after:
                future.result()

    def read(self) -> DataFrame:
        """Return the latest record for each key, excluding deleted keys."""
        latest = self._latest()
        return self._current(latest, self._folders(_get_live_writes(latest)))

    def fetch(self, near: DataFrame) -> DataFrame:
        """Return all current records in the buckets that the keys in ``near`` hash to."""
        latest = self._latest()
        return self._current(latest, self._bucket_folders(latest, near))

    def scan(self, near: DataFrame) -> DataFrame:
        """Like ``fetch``, but without the shuffle. For immutable rows; may return duplicates."""
        latest = self._latest()
        df = self._open(self._bucket_folders(latest, near), latest.info["schema"])
        return df.drop("_version", "_deleted")

    def _latest(self) -> Commit:
        if not (latest := self._log.latest()):
            raise ValueError(f"nothing is stored at {self._log.root}")
        return latest

    def _require_same_buckets(self, latest: Commit | None) -> None:
        if (
            latest
            and (stored_bucket_by := latest.info.get("bucket_by", []))
            != self._bucket_by
        ):
            raise ValueError(
                f"the table at {self._log.root} has buckets by {stored_bucket_by}"
            )

    def _current(self, latest: Commit, folders: Sequence[str]) -> DataFrame:
        df = self._open(folders, latest.info["schema"])
        if len(latest.info["live"]) > 1:
            df = _get_latest_records(df, latest.info["keys"])
        return df.filter("NOT _deleted").drop("_version", "_deleted")

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*map(expr, self._bucket_by)), lit(n_buckets)).alias(
            "_bucket"
        )

    def _bucket_count(
        self, df: DataFrame, max_rows: int | None, to_compact: list[_WriteEntry]
    ) -> int:
        if not self._bucket_by:
            return 1
        n_rows = df.count() if max_rows is None else max_rows
        n_rows += sum(write.n_rows for write in to_compact)
        min_buckets = n_rows / get_positive_int_conf(
            self._spark, BUCKET_ROWS_CONF_KEY, DEFAULT_BUCKET_ROWS
        )
        return 2 ** math.ceil(math.log2(max(min_buckets, 1)))

    def _write(
        self, df: DataFrame, keys: Sequence[str], n_buckets: int, path: str
    ) -> int:
        """Write ``df`` sorted by key within each partition and return the row count."""
        partition_cols = ["_bucket"] if n_buckets > 1 else []
        if partition_cols:
            df = df.select("*", self._bucket(n_buckets)).hint(
                "rebalance", *partition_cols
            )
        observed_df, get_metrics = observe_metrics(df, "count(*)")
        observed_df.sortWithinPartitions(*partition_cols, *keys).write.parquet(
            path, partitionBy=partition_cols
        )
        return get_metrics()[0]

    def _folders(self, writes: Sequence[_WriteEntry]) -> list[str]:
        return self._log.paths(write.number for write in writes)

    def _bucket_folders(self, latest: Commit, near: DataFrame) -> list[str]:
        self._require_same_buckets(latest)
        writes = _get_live_writes(latest)
        max_buckets = max(write.n_buckets for write in writes)
        # Collects one row per bucket to read. Each smaller bucket count divides the largest.
        bucket_rows = (
            near.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        folders = []
        for write, folder in zip(writes, self._folders(writes)):
            buckets = {row[0] % write.n_buckets for row in bucket_rows}
            if write.n_buckets in (1, len(buckets)):
                folders.append(folder)
            else:
                paths = (f"{folder}/_bucket={bucket}" for bucket in sorted(buckets))
                folders += [
                    path for path in paths if HadoopPath(self._spark, path).exists()
                ]
        return folders

    def _open(self, folders: Sequence[str], schema: str) -> DataFrame:
        reader = self._spark.read.schema(f"{schema}, _version int, _deleted boolean")
        return reader.parquet(*folders, recursiveFileLookup=True)


def _get_live_writes(latest: Commit | None) -> list[_WriteEntry]:
    return [_WriteEntry(*entry) for entry in latest.info["live"]] if latest else []


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, aggregating per column to allow column pruning."""
    agg_cols = [max_by(name, "_version").alias(name) for name in df.drop(*keys).columns]
    return df.groupBy(*keys).agg(*agg_cols).select(*df.columns)
