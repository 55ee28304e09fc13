"""Word shingle sets, MinHash signatures, and exact Jaccard comparison for small batches of sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tokenloom.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
)
from tokenloom.llm.kernels.words import HASH_MULTIPLIER, Words, byte_class, mix64

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
# Maximum shared shingles per matrix multiplication. The float32 counts are exact up to 2^24.
_MATRIX_COLUMNS = 2**12


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted 64-bit shingle hashes. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. A shorter, non-empty text yields one."""
        words = Words.split(texts, _WORD_BYTES)
        # Pad each text with zeros so that a short text still forms one full shingle.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
        hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
        for offset in range(width):
            hashes *= HASH_MULTIPLIER
            hashes += padded[offset : offset + len(hashes)]
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        text_starts = words.offsets[:-1] + width * np.arange(len(texts))
        values = mix64(hashes[concat_ranges(text_starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_first = is_run_start(values)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(values[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, start: int, stop: int) -> "ShingleSets":
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def minwise_tokens(self, count: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature over ``count`` permutations, or zeros if it is empty."""
        multipliers = (
            np.random.default_rng(seed).integers(2**32, size=count, dtype=np.uint32) | 1
        )
        non_empty = np.flatnonzero(self.sizes)
        values = self.values.astype(np.uint32)
        starts = self.offsets[non_empty]
        minhashes = np.zeros((len(self.sizes), count), np.uint32)
        permuted = np.empty_like(values)
        for index, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            minhashes[non_empty, index] = np.minimum.reduceat(permuted, starts)
        return minhashes

    def holders(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingles and the min and max id of the sets that contain each."""
        order = np.argsort(self.values)
        run_starts = np.flatnonzero(is_run_start(self.values[order]))
        shingle_set_ids = np.repeat(set_ids, self.sizes)[order]
        min_ids, max_ids = (
            ufunc.reduceat(shingle_set_ids, run_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        return self.values[order[run_starts]], min_ids, max_ids

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes."""
        order = np.argsort(self.values)
        is_first = is_run_start(self.values[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        rows = offsets_to_parent_indices(self.offsets)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1
        sizes = np.zeros((len(self.sizes),) * 2, np.int64)
        chunk_starts = np.flatnonzero(is_run_start(columns // _MATRIX_COLUMNS)).tolist()
        for start, stop in pairwise([*chunk_starts, len(columns)]):
            chunk_columns = columns[start:stop] - columns[start]
            matrix = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
            matrix[rows[start:stop], chunk_columns] = 1
            sizes += (matrix @ matrix.T).astype(np.int64)
        np.fill_diagonal(sizes, self.sizes)
        return sizes

    def first_reachable(self, threshold: Fraction) -> np.ndarray:
        """Return the lowest set index in each set's connected component.

        Two sets are adjacent if their Jaccard similarity is at least ``threshold``.
        """
        intersection = self.intersections()
        union = self.sizes[:, None] + self.sizes - intersection
        adjacency = intersection * threshold.denominator >= union * threshold.numerator
        roots = np.arange(len(adjacency))
        while True:
            min_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
            if np.array_equal(min_roots, roots):
                return roots
            roots = min_roots[min_roots]
