"""Wu-Manber (1994) multi-pattern search, with words as the alphabet."""

import numpy as np
import pyarrow.compute as pc

from tokenloom.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from tokenloom.llm.kernels.words import HASH_MULTIPLIER, Words

# The text is split into lanes of this many words, so all cursors advance in one vectorised step.
_LANE_WORDS = 256
_MAX_BLOCK_WORDS = 3
_MAX_TABLE_BITS = 24


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` symbols at each start position."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset]) * HASH_MULTIPLIER
    return hashes


class PatternTable:
    """Shift table and suffix buckets for a set of distinct, equal-length patterns.

    ``patterns`` has one row of word IDs per pattern. ``symbols`` maps each word ID to its hash.
    """

    def __init__(self, patterns: np.ndarray, symbols: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_MAX_BLOCK_WORDS, (self.length + 1) // 2)
        self.bits = min(_MAX_TABLE_BITS, patterns.size.bit_length() + 6)
        pattern_symbols = symbols[patterns.ravel()]
        starts = np.arange(len(patterns)) * self.length
        last_block = self.length - self.block
        self.shifts = np.full(2**self.bits, min(last_block + 1, 255), np.uint8)
        # Later blocks overwrite earlier ones, which leaves the smallest safe shift.
        for offset in range(last_block + 1):
            self.shifts[self._slots(pattern_symbols, starts + offset)] = min(
                last_block - offset, 255
            )
        keys = self._bucket_keys(pattern_symbols, starts)
        self.bucket_order = np.argsort(keys)
        self.bucket_keys = keys[self.bucket_order]

    def candidates(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions and the index of the pattern to verify at each."""
        starts = self.unskipped(symbols)
        keys = self._bucket_keys(symbols, starts)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        counts = np.searchsorted(self.bucket_keys, keys, side="right") - bucket_starts
        return (
            np.repeat(starts, counts),
            self.bucket_order[concat_ranges(bucket_starts, counts)],
        )

    def unskipped(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start positions that the shift table cannot rule out."""
        start_count = len(symbols) - self.length + 1
        cursors = np.arange(0, start_count, _LANE_WORDS)
        stops = np.minimum(cursors + _LANE_WORDS, start_count)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(symbols, cursors + self.length - self.block)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidate_starts)

    def _slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, starts, self.block) >> (64 - self.bits)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys: the suffix bucket in the high bits, the prefix hash in the low bits."""
        prefix_length = self.length - self.block
        bucket = self._slots(symbols, starts + prefix_length)
        return (bucket << (64 - self.bits)) | (
            _hash_windows(symbols, starts, prefix_length) >> self.bits
        )


class WindowMatcher:
    """Matches ``window``-word n-grams from benchmark items. Shorter items must match in full.

    Each pattern length has its own table, so a short item does not reduce the shifts of the others.
    """

    def __init__(self, items: Words, window: int):
        encoded = items.spelled().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
        symbols = np.zeros(len(self.vocabulary), np.uint64)
        symbols[word_ids] = items.hashes()
        self.tables = []
        lengths = np.minimum(items.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_ids = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                items.offsets[item_ids], items.counts[item_ids] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            source_items = items.text_of(starts)[np.argsort(pattern_ids)]
            source_offsets = lengths_to_offsets(np.bincount(pattern_ids))
            self.tables.append(
                (PatternTable(patterns, symbols), source_items, source_offsets)
            )

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(start, end)`` word span of each match and distinct ``(text, item)`` pairs."""
        symbols, tokens = words.hashes(), words.spelled()
        spans = [np.empty((0, 2), np.int64)]
        pairs = [np.empty((0, 2), np.int64)]
        for table, source_items, source_offsets in self.tables:
            starts, pattern_ids = table.candidates(symbols)
            is_match = words.text_of(starts) == words.text_of(starts + table.length - 1)
            for offset in range(table.length):
                expected = self.vocabulary.take(table.patterns[pattern_ids, offset])
                is_match &= np.asarray(pc.equal(tokens.take(starts + offset), expected))
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
            spans.append(np.column_stack([starts, starts + table.length]))
            text_ids, pattern_ids = np.unique(
                [words.text_of(starts), pattern_ids], axis=1
            )
            counts = source_offsets[pattern_ids + 1] - source_offsets[pattern_ids]
            item_ids = source_items[concat_ranges(source_offsets[pattern_ids], counts)]
            pairs.append(np.column_stack([np.repeat(text_ids, counts), item_ids]))
        return np.concatenate(spans), np.unique(np.concatenate(pairs), axis=0)
