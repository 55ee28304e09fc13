"""Detect out-of-distribution text by comparing its byte bigrams with those of the training texts.

A classifier always predicts one of its classes. This check identifies text that fits none of them.
"""

import numpy as np
import pyarrow as pa

from tokenloom.llm.kernels.arrays import (
    count_per_segment,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# A language's most frequent pairs, up to this cumulative fraction, are known. The rest are noise.
_KNOWN_PAIR_COVERAGE = 0.995
# Pseudocount of known pairs added to every text, so that one pair cannot decide a very short text.
_PRIOR_PAIRS = 2


def _build_pair_codes() -> np.ndarray:
    """Build a lookup table from byte pair to code, with 0 where neither byte is part of a word.

    Case is ignored, except for uppercase following lowercase, which is typical of encoded data.
    """
    all_bytes = bytes(range(256))
    raw, lower, upper = (
        np.array(list(variant))
        for variant in (all_bytes, all_bytes.lower(), all_bytes.upper())
    )
    is_word_byte = (lower != upper) | (raw >= 0x80)
    second_byte = np.where((raw != upper)[:, None], raw, lower)
    return (
        (lower[:, None] << 8 | second_byte) * (is_word_byte[:, None] | is_word_byte)
    ).ravel()


_PAIR_CODES = _build_pair_codes().astype(np.uint16)


def known_pairs(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the pair codes that are frequent in the texts of at least one label."""
    codes, offsets = _encode_pairs(texts)
    pair_labels = labels[offsets_to_parent_indices(offsets)]
    is_known = np.zeros(len(_PAIR_CODES), bool)
    for label in np.unique(labels):
        pairs, counts = np.unique(
            codes[(pair_labels == label) & (codes > 0)], return_counts=True
        )
        order = np.argsort(-counts, kind="stable")
        is_known[
            pairs[order][
                lengths_to_offsets(counts[order])[:-1]
                < _KNOWN_PAIR_COVERAGE * counts.sum()
            ]
        ] = True
    return is_known


def known_pair_ratio(texts: pa.Array, is_known: np.ndarray) -> np.ndarray:
    """Return the smoothed fraction of each text's pairs that are set in ``is_known``."""
    codes, offsets = _encode_pairs(texts)
    n_pairs = np.diff(offsets) - count_per_segment(codes == 0, offsets)
    n_unknown = count_per_segment(~is_known[codes] & (codes > 0), offsets)
    return 1 - n_unknown / (n_pairs + _PRIOR_PAIRS)


def _encode_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code of the pair ending at each byte, and the text offsets."""
    data, offsets = flatten_bytes(texts)
    codes = np.zeros(len(data) + 1, np.uint16)
    codes[1:-1] = _PAIR_CODES[data[:-1].astype(np.uint16) << 8 | data[1:]]
    codes[offsets] = 0
    return codes[:-1], offsets
