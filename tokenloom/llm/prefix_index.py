"""Build prefix signatures for each distinct text, ordering shingles by corpus-wide frequency.

Texts are hash-partitioned into *slices* of a few megabytes, and shingles into the same number of
*buckets*. Each slice sends each bucket one packed row of its distinct shingles and their counts,
and receives one byte per shingle: its frequency level in the whole corpus. This counts every
shingle without broadcasting or joining a shingle table, and avoids skew because even the most
frequent shingle contributes at most one entry per slice.

Within a bucket, shingles are identified by 32 hash bits. The few collisions overestimate
frequencies, but do so consistently across slices. Any consistent ordering finds every similar
pair, so collisions only add a few candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tokenloom.llm.kernels import arrays
from tokenloom.llm.kernels.bitmaps import parity_bitmap
from tokenloom.llm.kernels.prefixes import PrefixScheme, frequency_levels
from tokenloom.llm.kernels.shingles import ShingleSets
from tokenloom.runtime import ship_package, get_num_partitions

_SHINGLE_COUNTS_SCHEMA = "bucket int, slice int, shingles binary, counts binary"
_FREQUENCY_LEVELS_SCHEMA = "bucket int, slice int, levels binary"
_INDEXED_TEXTS_SCHEMA = (
    "text_key binary, vertex long, n_shingles long, "
    "postings array<struct<signature: long, n_shared: long>>, bitmap binary, text binary"
)
# Maximum slices per task, even if the session has few shuffle partitions.
_SLICES_PER_TASK = 16
# Vertex id layout, from high to low bits: the quantized fraction of shingles unique to the text,
# its slice id, and its row index within the slice.
_SHARE_STEPS = 2**10 - 1
_SLICE_BITS = 29
_PLACE_BITS = 24


def index_texts(
    texts: DataFrame, num_slices: int, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    """Return one index row per distinct ``text_key`` in ``texts(text_key, text)``.

    The input must have no hot keys. Each row has ``vertex``, ``n_shingles`` and ``postings``, the
    signatures with their ``n_shared`` bounds. Texts with a smaller fraction of unique shingles
    (those found in no other text) get lower vertex ids. A text with too many unique shingles to
    match any other has no postings. The remaining rows include their ``bitmap`` and ``text``.
    """
    spark = texts.sparkSession
    ship_package(spark)
    num_tasks = max(get_num_partitions(spark), math.ceil(num_slices / _SLICES_PER_TASK))
    indexer = _PrefixIndexer(max(num_slices, 2 * num_tasks), shingle_words, scheme)
    sliced_df = texts.selectExpr(
        "*", f"int(pmod(xxhash64(text_key), {indexer.slices})) AS slice"
    )
    # Both passes over a slice reuse this shuffle, and both are deterministic given its rows.
    texts_by_slice = sliced_df.repartition(num_tasks, "slice").groupBy("slice")
    counts_df = texts_by_slice.applyInArrow(
        lambda rows: indexer.ask(rows), _SHINGLE_COUNTS_SCHEMA
    )
    counts_by_bucket = counts_df.repartition(num_tasks, "bucket").groupBy("bucket")
    levels_by_slice = (
        counts_by_bucket.applyInArrow(
            _compute_frequency_levels, _FREQUENCY_LEVELS_SCHEMA
        )
        .repartition(num_tasks, "slice")
        .groupBy("slice")
    )
    return texts_by_slice.cogroup(levels_by_slice).applyInArrow(
        lambda rows, level_rows: indexer.index(rows, level_rows), _INDEXED_TEXTS_SCHEMA
    )


@dataclass(frozen=True)
class _PrefixIndexer:
    slices: int
    shingle_words: int
    scheme: PrefixScheme

    def ask(self, rows: pa.Table) -> pa.Table:
        """Count the shingles in a slice and pack them into one row per bucket."""
        shingles = np.sort(self._sets(_deduplicate_by_text_key(rows)).values)
        run_starts = np.flatnonzero(arrays.is_run_start(shingles))
        counts = np.minimum(np.diff(run_starts, append=len(shingles)), 2**16 - 1)
        buckets = (shingles[run_starts] >> 32) * self.slices >> 32
        offsets = np.append(np.flatnonzero(arrays.is_run_start(buckets)), len(buckets))
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int32),
                "slice": pa.repeat(rows["slice"][0], len(offsets) - 1),
                "shingles": _pack_binary(
                    shingles[run_starts].astype(np.uint32), offsets
                ),
                "counts": _pack_binary(counts.astype(np.uint16), offsets),
            }
        )

    def index(self, rows: pa.Table, level_rows: pa.Table) -> pa.Table:
        """Build the index rows for a slice from its texts and their shingle frequency levels."""
        texts = _deduplicate_by_text_key(rows)
        sets = self._sets(texts)
        shingle_levels = _unpack_binary(
            level_rows.sort_by("bucket")["levels"], np.uint8
        )[0]
        order = np.argsort(sets.values)
        levels = np.empty(len(sets.values), np.uint8)
        levels[order] = shingle_levels[
            np.cumsum(arrays.is_run_start(sets.values[order])) - 1
        ]
        n_unique = arrays.count_per_segment(levels == 0, sets.offsets)
        is_candidate = (sets.sizes > 0) & (
            n_unique <= self.scheme.max_missing(sets.sizes)
        )

        empty_postings = np.empty(0, np.uint64), np.empty(0, np.int64)
        text_postings = [empty_postings] * len(texts)
        bitmaps = [None] * len(texts)
        for i in np.flatnonzero(is_candidate).tolist():
            span = slice(sets.offsets[i], sets.offsets[i + 1])
            text_postings[i] = self.scheme.signatures(sets.values[span], levels[span])
            bitmaps[i] = parity_bitmap(sets.values[span])
        signatures, bounds = zip(*text_postings)
        fields = np.concatenate(signatures).view(np.int64), np.concatenate(bounds)
        postings = pa.StructArray.from_arrays(fields, ["signature", "n_shared"])
        unique_share = -(-n_unique * _SHARE_STEPS // np.maximum(sets.sizes, 1))
        vertex_prefix = (
            unique_share << _SLICE_BITS | rows["slice"][0].as_py()
        ) << _PLACE_BITS
        return pa.table(
            {
                "text_key": texts["text_key"],
                "vertex": vertex_prefix | np.arange(len(texts)),
                "n_shingles": sets.sizes,
                "postings": arrays.list_array(
                    postings, arrays.lengths_to_offsets(list(map(len, bounds)))
                ),
                "bitmap": pa.array(bitmaps, pa.binary()),
                "text": pc.if_else(is_candidate, texts["text"], None),
            }
        )

    def _sets(self, texts: pa.Table) -> ShingleSets:
        column = texts["text"].combine_chunks()
        chunks = arrays.slices(arrays.item_sizes(column))
        parts = [ShingleSets.of(column[chunk], self.shingle_words) for chunk in chunks]
        offsets = arrays.lengths_to_offsets(
            np.concatenate([part.sizes for part in parts])
        )
        return ShingleSets(np.concatenate([part.values for part in parts]), offsets)


def _compute_frequency_levels(count_rows: pa.Table) -> pa.Table:
    """Sum a bucket's shingle counts and return the frequency levels for each input row."""
    shingles, offsets = _unpack_binary(count_rows["shingles"], np.uint32)
    counts, _ = _unpack_binary(count_rows["counts"], np.uint16)
    sort_keys = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(shingles), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    run_starts = np.flatnonzero(arrays.is_run_start(sort_keys >> 32))
    totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    levels = np.empty(len(shingles), np.uint8)
    levels[order] = np.repeat(
        frequency_levels(totals), np.diff(run_starts, append=len(shingles))
    )
    return count_rows.select(["bucket", "slice"]).append_column(
        "levels", _pack_binary(levels, offsets)
    )


def _deduplicate_by_text_key(rows: pa.Table) -> pa.Table:
    """Return one row per ``text_key``, sorted by key so the order is deterministic."""
    indexed_keys = pa.table(
        {"text_key": rows["text_key"], "place": np.arange(len(rows))}
    )
    first_rows = indexed_keys.group_by("text_key", use_threads=False).aggregate(
        [("place", "min")]
    )
    return rows.take(first_rows.sort_by("text_key")["place_min"])


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.binary_array(values, offsets).cast(pa.binary())


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
