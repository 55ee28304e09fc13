"""Tokenize texts by encoding only their distinct words, which are a small fraction of the total."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tokenloom.llm.kernels.arrays import binary_array, flatten_bytes, flatten_lists
from tokenloom.llm.kernels.words import Words, byte_class, in_byte_class

# Pre-tokenization pattern used by byte-level vocabularies in the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text to encode at once.
ENCODE_BYTES = 2**22

_CACHE_BYTES = 48 * 2**20
_SLOT_BITS = 22
_CHUNKS_PER_CALL = 2**14
_BLANKS = byte_class(rb"[ \n]")
_LETTERS = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!,.:;?]")
# Leading UTF-8 bytes of every character that a regex engine might treat as whitespace.
_MAYBE_SPACE = byte_class(rb"[\x00-\x20\xC2\xE1-\xE3]")


def chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at which texts can be split without changing the ``SPLIT_PATTERN`` matches.

    The last space or newline before a non-whitespace character always starts a match, and the text
    before it matches the same way whether or not more text follows. The same holds for punctuation
    after a letter.
    """
    content = data.tobytes()
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[: max(len(content) - 1, 0)] = (
        in_byte_class(content, _BLANKS)[:-1] & ~in_byte_class(content, _MAYBE_SPACE)[1:]
    )
    is_boundary[1:-1] |= (
        in_byte_class(content, _LETTERS)[:-1] & in_byte_class(content, _PUNCTUATION)[1:]
    )
    # Do not split at a text's trailing whitespace: the byte after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _BinaryBuffer:
    """Append-only buffer of binary values with lookup by index."""

    def __init__(self) -> None:
        self._offsets = bytearray(8)
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._offsets) + len(self._data)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class ChunkEncoder:
    """Encodes texts using ``encode_chunks``, which returns a list of token ids for each string.

    If ``by_words`` is set, each chunk is a word, and the tokenizer must split on ``SPLIT_PATTERN``.
    Otherwise each chunk is a whole text. A bounded cache holds the token ids of recent chunks.
    Entries are located by hash and verified by comparing bytes, so lookup cost does not depend on
    how full the cache is.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], pa.Array], by_words: bool):
        self._encode_chunks = encode_chunks
        self._by_words = by_words
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            chunk_offsets(data, text_offsets)
            if self._by_words
            else np.unique(text_offsets)
        )
        chunks = binary_array(data, boundaries).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed.view(np.int32),
            offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _packed_ids(self, distinct_chunks: pa.Array) -> pa.Array:
        while (
            self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES
            and len(self._chunks) > 1
        ):
            self._keep_reused()
        indices = self._places[_slots(distinct_chunks)]
        is_miss = np.asarray(pc.not_equal(self._chunks.take(indices), distinct_chunks))
        self._reused[indices[~is_miss]] = True
        misses = distinct_chunks.filter(is_miss)
        indices[is_miss] = len(self._chunks) + np.arange(len(misses))
        for start in range(0, len(misses), _CHUNKS_PER_CALL):
            batch = misses[start : start + _CHUNKS_PER_CALL]
            strings = (
                batch.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            )
            ids, offsets = flatten_lists(self._encode_chunks(strings))
            self._add(batch, binary_array(ids.to_numpy(), offsets))
        return self._ids.take(indices)

    def _keep_reused(self) -> None:
        reused_indices = np.flatnonzero(self._reused)
        chunks = self._chunks.take(reused_indices)
        ids = self._ids.take(reused_indices)
        self._clear()
        self._add(chunks, ids)

    def _clear(self) -> None:
        """Reset the cache so that it holds only the empty chunk and every slot points to it."""
        self._chunks, self._ids = _BinaryBuffer(), _BinaryBuffer()
        self._places, self._reused = np.zeros(2**_SLOT_BITS, np.int32), np.zeros(
            0, bool
        )
        self._add(pa.array([b""]), pa.array([b""]))

    def _add(self, chunks: pa.Array, packed_ids: pa.Array) -> None:
        self._places[_slots(chunks)] = len(self._chunks) + np.arange(len(chunks))
        self._reused = np.append(self._reused, np.zeros(len(chunks), bool))
        self._chunks.extend(chunks)
        self._ids.extend(packed_ids)


def _slots(chunks: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(chunks)
    words = Words(
        data.tobytes(), offsets, offsets[:-1], offsets[1:], np.arange(len(offsets))
    )
    return words.hashes() >> (64 - _SLOT_BITS)
