"""Helpers for ragged arrays (flat values plus offsets) and for slicing Arrow batches by size."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a kernel processes at once. Its temporary arrays are tens of times larger.
SLICE_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of ``values`` as a binary array with one element per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(item_sizes(lists))


def item_sizes(items: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the length of each list. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(items.type) else pc.binary_length
    )
    return length_fn(items).fill_null(0).to_numpy()


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split items into consecutive slices, each smaller than ``limit`` excluding its last item."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``limit`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slices(item_sizes(batch[column]), limit):
            yield batch[row_slice]


def slice_batches_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    max_group_bytes: float = math.inf,
) -> Iterator[pa.RecordBatch]:
    """Like ``slice_batches``, but keep rows with the same key in the same batch.

    Rows must be sorted by the integer column ``key``. Only groups larger than ``max_group_bytes``
    are split across batches.
    """
    pending, pending_bytes = [], 0
    for batch in slice_batches(batches, column):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        key_changed = bool(pending) and pending[-1][key][-1].as_py() != keys[-1]
        if last_group_start or key_changed or pending_bytes > max_group_bytes:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending, pending_bytes = [], 0
        pending.append(batch[last_group_start:])
        pending_bytes += pending[-1].nbytes
    if pending:
        yield pa.concat_batches(pending)
