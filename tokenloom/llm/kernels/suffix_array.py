"""Build suffix arrays over token streams and count the pages that contain each substring."""

import numpy as np

from tokenloom.llm.kernels.arrays import is_run_start


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``tokens`` by prefix doubling (Manber and Myers, 1993).

    Each pass sorts only the suffixes that are still tied, which quickly narrows to the repeats.
    """
    size = len(tokens)
    order = np.arange(size)
    tied_indices = np.arange(size)
    keys = tokens
    # Ranks are 1-based. The last entry is a sentinel for the empty suffix.
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffixes = order[tied_indices][key_order]
        is_first = is_run_start(keys[key_order])
        order[tied_indices] = suffixes
        ranks[suffixes] = np.maximum.accumulate(np.where(is_first, tied_indices + 1, 0))
        is_tied = ~(is_first & np.roll(is_first, -1))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def substring_support(
    tokens: np.ndarray, page_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the page count for each distinct substring of ``length`` tokens.

    ``page_indices`` gives each token's page, in ascending order. Substrings never span pages.
    """
    order = suffix_array(tokens)
    order = order[
        np.append(page_indices, np.full(length, -1))[order + length - 1]
        == page_indices[order]
    ]
    # Find adjacent suffixes whose longest common prefix (LCP) is at least ``length`` tokens.
    match_indices = np.arange(1, len(order))
    for offset in range(length):
        match_indices = match_indices[
            tokens[order[match_indices - 1] + offset]
            == tokens[order[match_indices] + offset]
        ]
    is_group_start = np.ones(len(order), bool)
    is_group_start[match_indices] = False
    page_count = int(page_indices.max(initial=0)) + 1
    pair_keys = np.sort(
        (np.cumsum(is_group_start) - 1) * page_count + page_indices[order]
    )
    return order[is_group_start], np.bincount(
        pair_keys[is_run_start(pair_keys)] // page_count
    )
