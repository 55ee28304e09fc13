"""Parity bitmaps for bounding the overlap of two sets (Sandes, Teodoro and Melo, 2020).

Each token flips one bit. Shared tokens cancel out, so the Hamming distance between two bitmaps is
at most the size of the sets' symmetric difference. A bitmap uses one to two bits per token, about
1/30 of the text size.
"""

from collections.abc import Sequence

import numpy as np


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of 64-bit hashes. Its length is a power of two."""
    n_bits = max(2 ** len(tokens).bit_length(), 64)
    flip_counts = np.bincount(
        ((tokens >> 16) % n_bits).astype(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def hamming_lower_bounds(bitmaps: Sequence[bytes]) -> np.ndarray:
    """Return a lower bound on the size of the symmetric difference for every pair of sets."""
    # XOR-folding a bitmap gives exactly the shorter bitmap of the same set.
    n_words = min(map(len, bitmaps)) // 8
    reshaped = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_words) for bitmap in bitmaps
    )
    folded = np.stack([np.bitwise_xor.reduce(rows) for rows in reshaped], axis=1)
    distances = np.zeros((len(bitmaps),) * 2, np.int32)
    step = max(2**20 // distances.size, 1)
    for start in range(0, n_words, step):
        chunk = folded[start : start + step]
        distances += np.bitwise_count(chunk[:, None] ^ chunk[..., None]).sum(
            0, dtype=np.int32
        )
    return distances
