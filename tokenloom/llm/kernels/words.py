"""Vectorised word tokenisation of text batches into UTF-8 byte spans and 64-bit hashes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tokenloom.llm.kernels.arrays import binary_array, flatten_bytes

ASCII_LOWER = bytes(range(256)).lower()

# Odd multiplier used to combine a sequence of hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def in_byte_class(content: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a class built by ``byte_class``."""
    return np.frombuffer(content.translate(table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as byte spans into a shared buffer.

    Word ``i`` is ``content[starts[i]:ends[i]]``. The words of text ``t`` have indices from
    ``offsets[t]`` up to, but not including, ``offsets[t + 1]``.
    """

    content: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes, fold_table: bytes = ASCII_LOWER
    ) -> "Words":
        """Translate each text with ``fold_table``, then extract maximal runs of ``word_bytes``."""
        data, text_offsets = flatten_bytes(texts)
        content = data.tobytes().translate(fold_table)
        in_word = np.concatenate([[False], in_byte_class(content, word_bytes), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            content, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content)
        )
        words_and_gaps = binary_array(np.frombuffer(self.content, np.uint8), boundaries)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``max_bytes``, deterministically across tasks and runs."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk + lengths.astype(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.content[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes
