"""Integer matrices in compressed sparse row (CSR) format, and sparse matrix multiplication."""

from dataclasses import dataclass

import numpy as np

from tokenloom.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
)


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]``, with ``columns`` ascending."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, offsets: np.ndarray) -> "Csr":
        """Build an incidence matrix where row ``i`` has ones in ``offsets[i]:offsets[i + 1]``."""
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int64), width)

    @classmethod
    def of_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
    ) -> "Csr":
        """Build a matrix from coordinate (COO) entries in any order, summing duplicates."""
        shift = width.bit_length()
        keys, values = sort_by_key(rows << shift | columns, values)
        run_starts = np.flatnonzero(is_run_start(keys))
        if len(run_starts) < len(keys):
            values = np.diff(
                lengths_to_offsets(values)[np.append(run_starts, len(keys))]
            )
            keys = keys[run_starts]
        offsets = lengths_to_offsets(np.bincount(keys >> shift, minlength=height))
        return cls(offsets, keys & (2**shift - 1), values, width)

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return offsets_to_parent_indices(self.offsets)

    def transposed(self) -> "Csr":
        return Csr.of_entries(
            self.columns, self.rows, self.values, self.width, self.height
        )

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using the row-wise algorithm (Gustavson, 1978), vectorized over all rows.

        Each entry ``(i, k)`` scales row ``k`` of ``other`` and adds it to row ``i`` of the result.
        The cost depends on the number of scalar multiplications, not on the matrix dimensions.
        """
        starts = other.offsets[self.columns]
        lengths = other.offsets[1:][self.columns] - starts
        entry_indices = concat_ranges(starts, lengths)
        products = np.repeat(self.values, lengths) * other.values[entry_indices]
        rows = np.repeat(self.rows, lengths)
        return Csr.of_entries(
            rows, other.columns[entry_indices], products, self.height, other.width
        )


def sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``keys`` and ``values`` sorted by key. Both must be non-negative."""
    if (keys[1:] >= keys[:-1]).all():
        return keys, values
    shift = int(values.max()).bit_length()
    if int(keys.max()).bit_length() + shift > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    # Sorting bit-packed integers is several times faster than argsort.
    packed = np.sort(keys << shift | values)
    return packed >> shift, packed & (2**shift - 1)
