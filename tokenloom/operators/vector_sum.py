"""Tree aggregation for element-wise sums of model-sized vectors across any number of tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tokenloom.runtime import Batches, map_batches

Vectors = dict[str, np.ndarray]

SLICE_LENGTH = 2**15
FAN_IN = 48

_SLICE_SCHEMA = "name string, slice_no int, copy_no int, dtype string, content binary"


def tree_sum_vectors(
    df: DataFrame,
    task_sums: Callable[[Batches], Vectors],
    tasks: int,
    fan_in: int = FAN_IN,
) -> Vectors:
    """Sum the vectors that ``task_sums`` returns per partition, by name and in double precision.

    Vectors are split into slices and summed in a tree of shuffles sized for about ``tasks``
    partial sums. Each level merges ``fan_in`` partial sums into one and distributes their slices
    over as many tasks, so each task receives about one partial sum's worth of data regardless of
    cluster size. Only the totals are collected to the driver. Partial sums are added in a fixed
    order to keep floating-point rounding deterministic.
    """
    slices = map_batches(
        df, partial(_emit_partial_sums, task_sums=task_sums), _SLICE_SCHEMA
    )
    n_partials = tasks
    while True:
        width = min(n_partials, fan_in)
        n_partials = math.ceil(n_partials / fan_in)
        partition_id = expr(f"copy_no % {n_partials} * {width} + slice_no % {width}")
        shuffled = slices.repartitionById(
            n_partials * width, partition_id
        ).sortWithinPartitions("copy_no")
        slices = map_batches(shuffled, partial(_add, width=width), _SLICE_SCHEMA)
        if n_partials == 1:
            break
    totals = dict(_decode_slices(slices.toArrow().to_batches()))
    return {
        name: np.concatenate([totals[key] for key in sorted(totals) if key[0] == name])
        for name in {name for name, _ in totals}
    }


def _emit_partial_sums(
    batches: Batches, task_sums: Callable[[Batches], Vectors]
) -> Batches:
    copy_no = TaskContext.get().partitionId()
    for name, vector in task_sums(batches).items():
        for slice_no, start in enumerate(range(0, len(vector), SLICE_LENGTH)):
            yield _encode_slice(
                name, slice_no, copy_no, vector[start : start + SLICE_LENGTH]
            )


def _add(batches: Batches, width: int) -> Batches:
    totals = {}
    for key, values in _decode_slices(batches):
        if key in totals:
            totals[key] += values
        else:
            totals[key] = values.astype(np.float64)
    copy_no = TaskContext.get().partitionId() // width
    for (name, slice_no), total in totals.items():
        yield _encode_slice(name, slice_no, copy_no, total)


def _encode_slice(
    name: str, slice_no: int, copy_no: int, values: np.ndarray
) -> pa.RecordBatch:
    """Build a single-row ``_SLICE_SCHEMA`` batch that shares memory with ``values`` (zero-copy)."""
    offsets = pa.py_buffer(np.array([0, values.nbytes], np.int32))
    return pa.record_batch(
        {
            "name": pa.array([name], pa.string()),
            "slice_no": pa.array([slice_no], pa.int32()),
            "copy_no": pa.array([copy_no], pa.int32()),
            "dtype": pa.array([values.dtype.str], pa.string()),
            "content": pa.Array.from_buffers(
                pa.binary(), 1, [None, offsets, pa.py_buffer(values)]
            ),
        }
    )


def _decode_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    for batch in batches:
        for name, slice_no, _, dtype, content in zip(*batch.columns):
            values = np.frombuffer(content.as_buffer(), dtype.as_py())
            yield (name.as_py(), slice_no.as_py()), values
