"""Blocking for similarity joins: group candidate texts into bounded-size comparison blocks.

A candidate group (column ``crowd``) is an arbitrarily large set of texts, each identified by its
``vertex`` id. These helpers split groups into blocks and prune the blocks before any text is
shuffled to them. Neither step drops a matching pair. ``n_shared`` is an upper bound on the number
of shingles that a member shares with any other member.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tokenloom.llm.frames import Stored
from tokenloom.llm.kernels.arrays import is_run_start, slice_batches_by_group
from tokenloom.llm.kernels.bitmaps import hamming_lower_bounds
from tokenloom.runtime import Batches, map_batches, repartition_by_keys

# Approximate maximum number of shingles per block. Long texts get a higher weight to stay under it.
_BLOCK_SHINGLES = 2**21


def block_weight(capacity: int) -> str:
    """Return SQL for a text's weight in a block of ``capacity`` texts, capped so four always fit."""
    return f"least(1 + n_shingles * {capacity} div {_BLOCK_SHINGLES}, {capacity // 4})"


def block_count(capacity: int, among: str = "true") -> Column:
    return expr(
        f"ceil(sum({block_weight(capacity)}) FILTER (WHERE {among}) / {capacity})"
    )


def overlap_slack(threshold: Fraction) -> str:
    """Return SQL for a multiple of ``(1 + t) n_shared - 2 t n_shingles``, with threshold ``t``.

    The overlap of two texts is at most the mean of their ``n_shared``. A pair can therefore match
    only if its slacks sum to zero or more, so at least one text must be a *hub*, meaning that its
    slack is non-negative.
    """
    numerator, denominator = threshold.as_integer_ratio()
    return f"{numerator + denominator} * n_shared - {2 * numerator} * n_shingles"


def build_outlier_blocks(
    candidates_df: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Build blocks that pair each outlier with every member of its group that it could match.

    ``candidates_df`` has ``crowd, vertex, n_shingles, n_shared, outside``, where ``outside`` flags
    outliers. The result replaces ``crowd`` and ``outside`` with ``block``. Only pairs that include
    a hub are needed, so texts that merely share a template are never compared, and variants of one
    original are compared only with that original.
    """
    numerator, denominator = threshold.as_integer_ratio()
    members_df = candidates_df.filter(
        f"{denominator} * n_shared >= {numerator} * n_shingles"
    )
    members_df = members_df.selectExpr("*", f"{overlap_slack(threshold)} AS slack")
    max_slack = Stored.of(
        members_df.groupBy("crowd").agg(F.max("slack").alias("best")), "slacks"
    )
    eligible_df = max_slack.attach_to(members_df, "crowd").filter("slack + best >= 0")
    # Pair outlier hubs with all members. The other outliers then only need the non-outlier hubs.
    grid_expr = """inline(array(
        struct(xxhash64(crowd, 0) AS grid, outside AND slack >= 0 AS across, true AS down),
        struct(xxhash64(crowd, 1) AS grid, outside AND slack < 0 AS across,
               NOT outside AND slack >= 0 AS down)))"""
    return _tiles(
        eligible_df.selectExpr(
            *candidates_df.drop("crowd", "outside").columns, grid_expr
        ),
        tile_size,
    )


def prune_blocks(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(block, vertex)`` for the sub-blocks that could still contain a new match.

    ``members_df`` has ``block, vertex, component, n_shingles, n_shared, bitmap``. A pair is pruned
    if it is already in the same component, or if its ``n_shared`` bounds or parity bitmaps rule out
    sufficient overlap. Sub-blocks are the connected components of the remaining pairs, and
    identical sub-blocks from different blocks are deduplicated.
    """
    sorted_df = repartition_by_keys(members_df, "block").sortWithinPartitions(
        "block", "vertex"
    )
    subblocks_df = map_batches(
        sorted_df, partial(_prune_batches, threshold=threshold), "vertices array<long>"
    )
    keyed_df = subblocks_df.distinct().selectExpr(
        "xxhash64(vertices) AS block", "vertices"
    )
    return keyed_df.selectExpr("block", "explode(vertices) AS vertex")


def meets_threshold(
    overlap: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return which pairs meet the Jaccard ``threshold``, given their ``overlap`` and set ``sizes``."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= (sizes[:, None] + sizes) * numerator


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's lowest index."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.minimum(
            np.where(adjacency, roots, len(roots)).min(axis=1), roots
        )
        if np.array_equal(min_labels, roots):
            return roots
        roots = min_labels[min_labels]


def block_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    """Yield the row slice of each block in a batch sorted by ``block``."""
    starts = np.flatnonzero(is_run_start(batch["block"].to_numpy())).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(batch)]))


def _tiles(members_df: DataFrame, tile_size: int) -> DataFrame:
    """Tile the cross product of each ``grid``'s ``across`` and ``down`` members into blocks."""
    passthrough_cols = members_df.drop("grid", "across", "down").columns
    grid_sizes_df = members_df.groupBy("grid").agg(
        block_count(tile_size, among="down").alias("height"),
        block_count(tile_size, among="across").alias("width"),
    )
    joined_df = Stored.of(
        grid_sizes_df.filter("height > 0 AND width > 0"), "grids"
    ).attach_to(members_df, "grid")
    row_members_df = joined_df.filter("down").selectExpr(
        *passthrough_cols,
        "grid",
        "pmod(xxhash64(vertex), height)",
        "explode(sequence(0, width - 1))",
    )
    column_members_df = joined_df.filter("across").selectExpr(
        *passthrough_cols,
        "grid",
        "explode(sequence(0, height - 1))",
        "pmod(xxhash64(vertex), width)",
    )
    tiles_df = row_members_df.union(column_members_df).toDF(
        *passthrough_cols, "grid", "row_no", "column_no"
    )
    return tiles_df.selectExpr(
        "xxhash64(grid, row_no, column_no) AS block", *passthrough_cols
    ).distinct()


def _prune_batches(batches: Batches, threshold: Fraction) -> Batches:
    for batch in slice_batches_by_group(batches, "block", "bitmap"):
        names = "vertex", "component", "n_shingles", "n_shared"
        columns, bitmaps = [batch[name].to_numpy() for name in names], batch[
            "bitmap"
        ].to_pylist()
        subblocks = []
        for block in block_slices(batch):
            vertices, components, sizes, bounds = (column[block] for column in columns)
            bitmap_bounds = (
                sizes[:, None] + sizes - hamming_lower_bounds(bitmaps[block])
            ) // 2
            max_overlap = np.minimum(bitmap_bounds, np.minimum(bounds[:, None], bounds))
            is_candidate = meets_threshold(max_overlap, sizes, threshold) & (
                components[:, None] != components
            )
            roots = label_components(is_candidate)
            subblocks += [
                vertices[roots == root]
                for root in np.flatnonzero(np.bincount(roots) > 1)
            ]
        yield pa.record_batch({"vertices": pa.array(subblocks, pa.list_(pa.int64()))})
