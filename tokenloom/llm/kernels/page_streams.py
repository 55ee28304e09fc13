"""Represent pages as streams of tag and word tokens, and find substrings repeated across pages."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tokenloom.llm.kernels.arrays import (
    count_per_segment,
    flatten_lists,
    offsets_to_parent_indices,
    is_run_start,
)
from tokenloom.llm.kernels.markup import Block
from tokenloom.llm.kernels.suffix_array import substring_support
from tokenloom.llm.kernels.words import HASH_MULTIPLIER, Words, byte_class

_TOKEN_BYTES = byte_class(rb"[^ ]")
_IDENTITY_TABLE = bytes(range(256))


def stream_of(blocks: Sequence[Block]) -> str | None:
    """Serialize blocks as alternating lines of tags and text, or return None if there are none."""
    return "\n".join(f"{block.tags}\n{block.text}" for block in blocks) or None


@dataclass(frozen=True)
class PageStreams:
    """Concatenated token hashes for a batch of pages, salted by host so matches stay within a host.

    A *window* is a fixed-length token n-gram within one page, identified by a 64-bit hash.
    """

    tokens: np.ndarray
    run_offsets: np.ndarray
    page_offsets: np.ndarray

    @classmethod
    def of(cls, streams: pa.Array, hosts: np.ndarray) -> "PageStreams":
        runs, page_run_offsets = flatten_lists(pc.split_pattern(streams, "\n"))
        words = Words.split(runs, _TOKEN_BYTES, _IDENTITY_TABLE)
        page_offsets = words.offsets[page_run_offsets]
        tokens = (
            words.hashes()
            ^ hosts.view(np.uint64)[offsets_to_parent_indices(page_offsets)]
        )
        return cls(tokens, words.offsets, page_offsets)

    def repeats(
        self, length: int, min_pages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows found on at least ``min_pages`` pages, and one page index for each.

        Uses a suffix array. ``min_pages`` has one entry per page: the threshold for its host.
        """
        page_indices = offsets_to_parent_indices(self.page_offsets)
        starts, support = substring_support(self.tokens, page_indices, length)
        starts = starts[support >= min_pages[page_indices[starts]]]
        return self._windows(starts, length), page_indices[starts]

    def page_counts(self, windows: np.ndarray, length: int) -> np.ndarray:
        """Count the distinct pages that contain each of the sorted ``windows``."""
        starts, window_indices = self._occurrences(windows, length)
        pair_keys = np.sort(
            window_indices * len(self.page_offsets)
            + offsets_to_parent_indices(self.page_offsets)[starts]
        )
        pair_window_indices = pair_keys[is_run_start(pair_keys)] // len(
            self.page_offsets
        )
        return np.bincount(pair_window_indices, minlength=len(windows))

    def block_levels(
        self, windows: np.ndarray, levels: np.ndarray, length: int, min_coverage: float
    ) -> np.ndarray:
        """Return each block's highest level whose windows cover ``min_coverage`` of its words, or 0.

        Each of the sorted ``windows`` counts toward its entry in ``levels`` and all lower levels.
        """
        starts, window_indices = self._occurrences(windows, length)
        token_levels = np.zeros(len(self.tokens), np.int8)
        for offset in range(length):
            token_levels[starts + offset] = np.maximum(
                token_levels[starts + offset], levels[window_indices]
            )
        word_counts = np.diff(self.run_offsets)[1::2]
        max_levels = np.zeros(len(word_counts), np.int8)
        for level in range(token_levels.max(initial=0)):
            max_levels += (
                count_per_segment(token_levels > level, self.run_offsets)[1::2]
                >= min_coverage * word_counts
            )
        return max_levels

    def _windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes *= HASH_MULTIPLIER
            hashes += self.tokens[starts + offset]
        return hashes.view(np.int64)

    def _occurrences(
        self, windows: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in the sorted ``windows``."""
        page_ends = np.repeat(self.page_offsets[1:], np.diff(self.page_offsets))
        starts = np.flatnonzero(np.arange(len(page_ends)) + length <= page_ends)
        hashes = self._windows(starts, length)
        window_indices = np.searchsorted(windows, hashes)
        is_match = window_indices < len(windows)
        is_match[is_match] = windows[window_indices[is_match]] == hashes[is_match]
        return starts[is_match], window_indices[is_match]
