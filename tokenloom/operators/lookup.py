"""Skew-aware joins between a large DataFrame and a lookup table with unique keys.

A small lookup table is broadcast. A large one uses a *hot/cold split*: join key frequencies are
counted, and the entries for the most frequent keys are broadcast, up to the broadcast limit. Rows
that only reference hot keys are joined map-side. Only the remaining rows use a shuffle join, so the
full table is never replicated and no shuffled key is frequent enough to cause a straggler.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, isnotnull, lit, struct

from tokenloom.runtime import (
    materialize,
    materialize_with_metrics,
    get_num_partitions,
    union_all,
)

# Maximum size of a broadcast table, in bytes.
BROADCAST_LIMIT_SETTING = "spark.tokenloom.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 2**20

# Hash table overhead per entry, excluding its values.
_ENTRY_OVERHEAD_BYTES = 64
# A key with this fraction of a task's rows is hot regardless of the broadcast limit.
_MAX_COLD_SHARE = 0.25
_JOIN_TYPE_FILTERS = {
    "left": "true",
    "inner": "_entry IS NOT NULL",
    "semi": "_entry IS NOT NULL",
    "anti": "_entry IS NULL",
}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES))
    )


def broadcast_capacity(spark: SparkSession, value_bytes: int = 0) -> int:
    """Return how many entries of the given size fit within the session's broadcast limit."""
    return broadcast_limit(spark) // (_ENTRY_OVERHEAD_BYTES + value_bytes)


def fits_broadcast(spark: SparkSession, max_rows: int, value_bytes: int = 0) -> bool:
    """Return whether ``max_rows`` entries fit within the session's broadcast limit."""
    return max_rows <= broadcast_capacity(spark, value_bytes)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per ``key``.

    Attributes:
        is_small: whether the whole table can be broadcast.
        value_bytes: the size of an entry's values in bytes.
        hot: for a large table, ``(_hot_key, _hot_entry)`` for each detected hot key. The entry is
            null if the hot key is missing from the table.
    """

    table: DataFrame
    key: str
    is_small: bool = False
    value_bytes: int = 0
    hot: DataFrame | None = None

    @classmethod
    def sized(
        cls, table: DataFrame, key: str, max_rows: int, value_bytes: int = 0
    ) -> "Lookup":
        """Create a lookup, choosing the join strategy from an upper bound on the table size."""
        is_small = fits_broadcast(table.sparkSession, max_rows, value_bytes)
        return cls(table, key, is_small, value_bytes)

    @classmethod
    def stored(cls, table: DataFrame, key: str, value_bytes: int = 0) -> "Lookup":
        """Materialize ``table`` and choose the join strategy from its actual row count."""
        materialized, (row_count,) = materialize_with_metrics(
            table, "lookup", "count(*)"
        )
        return cls.sized(materialized, key, row_count, value_bytes)

    def join(
        self, df: DataFrame, on: str, salt_cols: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to the lookup table, using the SQL expression ``on`` as the join key.

        ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Hot-key rows that go through a shuffle
        are salted with the hash of ``salt_cols`` to distribute them across tasks.
        """
        splits = self.divide(df, [on])
        return union_all(
            [lookup._join(split, on, salt_cols, how) for split, lookup in splits]
        )

    def divide(
        self, df: DataFrame, join_keys: Sequence[str]
    ) -> list[tuple[DataFrame, "Lookup"]]:
        """Split ``df`` into one or two subsets, each paired with a lookup for all ``join_keys``.

        Key frequencies are computed once for the whole series of joins.
        """
        if self.is_small or self.hot is not None:
            return [(df, self)]
        if df.isStreaming:
            return [(df, replace(self, hot=self._lowest_entries()))]
        hot, hot_fraction = self._commonest_entries(df, join_keys)
        matched = hot.filter("_hot_entry IS NOT NULL")
        broadcast_lookup = Lookup(
            matched.select("_hot_entry.*"), self.key, is_small=True
        )
        if hot_fraction == 1:
            return [(df, broadcast_lookup)]
        shuffle_lookup = replace(self, hot=hot)
        # Each subset recomputes the input, so only split if most rows would avoid the shuffle.
        if hot_fraction ** len(join_keys) < 0.5:
            return [(df, shuffle_lookup)]
        flagged = df.withColumn("_all_hot", lit(True))
        for join_key in join_keys:
            flagged = _with_hot_entry(flagged, join_key, hot)
            flagged = flagged.withColumn("_all_hot", expr("_all_hot AND _is_hot"))
            flagged = flagged.drop("_is_hot", "_hot_entry")
        return [
            (flagged.filter("_all_hot").drop("_all_hot"), broadcast_lookup),
            (flagged.filter("NOT _all_hot").drop("_all_hot"), shuffle_lookup),
        ]

    def _join(
        self, df: DataFrame, on: str, salt_cols: Sequence[str], how: str
    ) -> DataFrame:
        if self.is_small:
            entries = broadcast(self.table.withColumnRenamed(self.key, "_key"))
            return df.join(entries, expr(f"{on} = _key"), how).drop("_key")
        # Hot rows get their entry from the broadcast, so salt them and let them match nothing here.
        salt = f"if(_is_hot, hash({', '.join(salt_cols)}), 0)"
        salted_key = f"struct(if(_is_hot, NULL, {on}) AS key, {salt} AS salt)"
        cold = self._entries().selectExpr(
            "struct(_key AS key, 0 AS salt) AS _address", "_entry"
        )
        joined = (
            _with_hot_entry(df, on, self.hot)
            .join(cold.hint("merge"), expr(f"{salted_key} = _address"), "left")
            .withColumn("_entry", coalesce("_hot_entry", "_entry"))
            .filter(_JOIN_TYPE_FILTERS[how])
        )
        value_cols = (
            self.table.drop(self.key).columns if how in ("left", "inner") else []
        )
        enriched = joined.select(
            "*", *(col("_entry")[name].alias(name) for name in value_cols)
        )
        return enriched.drop("_is_hot", "_hot_entry", "_address", "_entry")

    def _entries(self) -> DataFrame:
        keyed = self.table.select(
            col(self.key).alias("_key"), struct("*").alias("_entry")
        )
        return keyed.filter("_key IS NOT NULL")

    def _max_hot_keys(self, keys_per_row: int) -> int:
        spark = self.table.sparkSession
        min_keys_for_skew = int(
            keys_per_row * get_num_partitions(spark) / _MAX_COLD_SHARE
        )
        return max(broadcast_capacity(spark, self.value_bytes), min_keys_for_skew)

    def _commonest_entries(
        self, df: DataFrame, join_keys: Sequence[str]
    ) -> tuple[DataFrame, float]:
        """Return the ``hot`` entries for ``df`` and the fraction of key occurrences they cover.

        An entry is only worth broadcasting if its key frequency exceeds the number of tasks.
        At most ``n`` keys can each cover ``1/n`` of all rows, which bounds the broadcast size.
        """
        num_tasks = get_num_partitions(df.sparkSession)
        keys = df.selectExpr(f"explode(array({', '.join(join_keys)})) AS _hot_key")
        frequent, (total,) = materialize_with_metrics(
            keys.groupBy("_hot_key").count(),
            "key-counts",
            "sum(count)",
            keep=f"count > {num_tasks}",
        )
        hot_keys = frequent.filter(
            col("count") >= (total or 0) / self._max_hot_keys(len(join_keys))
        )
        join_condition = expr("_hot_key = _key")
        matched = self._entries().join(broadcast(hot_keys), join_condition, "semi")
        hot, (hot_count,) = materialize_with_metrics(
            hot_keys.join(broadcast(matched), join_condition, "left"),
            "hot-entries",
            "sum(count)",
        )
        hot_fraction = (hot_count or 0) / total if total else 1
        return hot.selectExpr("_hot_key", "_entry AS _hot_entry"), hot_fraction

    def _lowest_entries(self) -> DataFrame:
        """Return the entries with the lowest keys, to use as ``hot`` for streaming input.

        Key frequencies cannot be counted on a stream, but vocabularies rank common tokens first.
        """
        lowest = self._entries().orderBy("_key").limit(self._max_hot_keys(1))
        return materialize(lowest.toDF("_hot_key", "_hot_entry"), "hot-entries")


def _with_hot_entry(df: DataFrame, on: str, hot: DataFrame) -> DataFrame:
    """Add ``_is_hot`` and ``_hot_entry``. Null can be a hot key too, although it has no entry."""
    entries = broadcast(hot.withColumn("_is_hot", lit(True)))
    joined = df.join(entries, expr(f"{on} <=> _hot_key"), "left").drop("_hot_key")
    return joined.withColumn("_is_hot", isnotnull("_is_hot"))
