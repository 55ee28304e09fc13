"""DataFrame plumbing that the corpus operators share."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tokenloom.llm.kernels.arrays import item_sizes, slice_batches, slices
from tokenloom.operators.lookup import fits_broadcast
from tokenloom.runtime import (
    Batches,
    make_arrow_udf,
    map_batches,
    materialize,
    get_num_partitions,
)

# An upper bound of the values in one row of a ``Stored`` table that is joined.
_NARROW_ROW_BYTES = 64


def temp_column_name() -> str:
    """A column name that no input can have."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """The text for code that decodes it: empty for null, with U+FFFD for invalid UTF-8."""
    return make_valid_utf8(text_or_empty(name))


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Append the fields of a struct as columns. They replace columns of the same names."""
    holder = temp_column_name()
    extended = rows.select("*", fields.alias(holder))
    names = extended.schema[holder].dataType.names
    return extended.drop(*names).select("*", f"{holder}.*").drop(holder)


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """A column function that calls ``function`` on a few megabytes of its first argument a time."""

    def in_slices(texts: pa.Array, *others: pa.Array) -> pa.Array:
        parts = slices(item_sizes(texts)) or [slice(0, 0)]
        return pa.concat_arrays(
            [function(*(column[part] for column in (texts, *others))) for part in parts]
        )

    in_slices.__name__ = function.__name__
    return make_arrow_udf(in_slices, return_type)


def map_column(
    rows: DataFrame,
    keys: Sequence[str],
    source: Column,
    function: Callable[[pa.Array], list[pa.Array]],
    schema: str,
) -> DataFrame:
    """``keys`` and the columns ``schema`` that ``function`` makes of slices of ``source``.

    Unlike ``text_udf``, this hands each slice's result back at once, which suits large results.
    """
    added = StructType.fromDDL(schema)
    name = temp_column_name()
    chosen = rows.select(*keys, source.alias(name)).drop(*added.names)
    result = StructType([*chosen.schema.fields[:-1], *added.fields])

    def extend(batches: Batches) -> Batches:
        for batch in slice_batches(batches, name):
            yield pa.record_batch(
                [*batch.columns[:-1], *function(batch[name])], result.names
            )
            # Arrow would otherwise hold on to the memory for as long as the worker lives.
            pa.default_memory_pool().release_unused()

    extend.__name__ = function.__name__
    return map_batches(chosen, extend, result)


@dataclass(frozen=True)
class Stored:
    """A table of narrow rows in the shared scratch folder, and how many they are."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, purpose: str) -> "Stored":
        written = materialize(rows, purpose)
        return cls(written, written.count())

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.count, _NARROW_ROW_BYTES)

    def renamed(self, *names: str) -> "Stored":
        return Stored(self.rows.toDF(*names), self.count)

    def attach_to(self, rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join ``rows``, in which a key may be hot, to this table, in which keys are unique.

        A small table is broadcast. Of a large one, only the entries of the commonest keys are,
        one key per task, so no key that is shuffled holds more than a task's share of the rows.
        """
        if self.is_small:
            return rows.join(broadcast(self.rows), key, how)
        commonest = rows.groupBy(key).count().orderBy(desc("count"))
        hot_keys = commonest.limit(get_num_partitions(rows.sparkSession)).select(key)
        hot = broadcast(materialize(hot_keys, "hot-keys"))
        hot_entries = broadcast(self.rows.join(hot, key, "semi"))
        in_place = rows.join(hot, key, "semi").join(hot_entries, key, how)
        return in_place.union(rows.join(hot, key, "anti").join(self.rows, key, how))
