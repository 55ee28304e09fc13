"""Map-side deduplication for cases where Spark does no partial aggregation.

A batch ``dropDuplicates`` deduplicates within each task before the shuffle. A streaming one does
not, nor does one that follows a shuffle on other keys. In those cases, all duplicates of a row
that a producer keeps resending would end up in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokenloom import runtime


def deduplicate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``keys``, avoiding hot keys in the shuffle."""
    return (
        deduplicate_within_batches(df, *keys) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows with duplicate ``keys``, without a shuffle or any state.

    Keeps one row per key value, including null, in each Arrow batch (10,000 input rows by
    default). Only the key columns leave the JVM. A non-streaming DataFrame small enough for a
    single task is returned unchanged.
    """
    if not df.isStreaming and runtime.estimate_size_bytes(df) <= runtime.ONE_TASK_BYTES:
        return df
    return df.filter(runtime.make_arrow_udf(_is_first, "boolean")(*keys))


def _is_first(*keys: pa.Array) -> pa.Array:
    key_names = [f"key{i}" for i in range(len(keys))]
    num_rows = len(keys[0])
    indexed = pa.table([*keys, np.arange(num_rows)], [*key_names, "place"])
    first_indices = indexed.group_by(key_names, use_threads=False).aggregate(
        [("place", "min")]
    )
    is_first = np.zeros(num_rows, bool)
    is_first[first_indices["place_min"].to_numpy()] = True
    return pa.array(is_first)
