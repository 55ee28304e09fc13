"""Tokenize texts with third-party tokenizers and track the bytes that each token covers."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tokenloom.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    item_sizes,
    lengths_to_offsets,
)
from tokenloom.llm.kernels.chunks import ChunkEncoder
from tokenloom.llm.token_store import encode_with_eos

# Represents a space in a SentencePiece vocabulary.
_SPACE_MARKER = "▁"
# Bytes that a byte-level vocabulary maps to themselves. The rest map sequentially from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Probe text that is altered by every normalizer except the one that only escapes spaces.
_NORMALIZATION_PROBE = "  A\t\nﬁé\x01  "

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokens:
    """Token ids and byte lengths for a batch. Text ``t`` spans ``offsets[t]:offsets[t + 1]``."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def only(self, text_mask: np.ndarray) -> "Tokens":
        """Keep tokens only where ``text_mask`` is true. The other texts remain, with no tokens."""
        counts = np.diff(self.offsets)
        token_mask = np.repeat(text_mask, counts)
        return Tokens(
            self.ids[token_mask],
            self.lengths[token_mask],
            lengths_to_offsets(counts * text_mask),
        )

    def part(self, text_slice: slice) -> "Tokens":
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        span = slice(offsets[0], offsets[-1])
        return Tokens(
            self.ids[span].astype(np.int64), self.lengths[span], offsets - offsets[0]
        )


@dataclass(frozen=True)
class ByteTokenizer:
    """``encode`` expects texts with a leading space. ``spellings`` maps each id to its bytes."""

    encode: EncodeFn
    spellings: pa.Array

    def tokenize(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the tokens and a mask of the texts that their tokens reconstruct exactly."""
        ids, offsets = self.encode(texts)
        token_bytes = self.spellings.take(ids)
        data, token_offsets = flatten_bytes(token_bytes)
        is_lossless = pc.equal(
            binary_array(data, token_offsets[offsets]), texts.cast(token_bytes.type)
        )
        return Tokens(ids, item_sizes(token_bytes), offsets), np.asarray(is_lossless)


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes) -> ByteTokenizer:
    """Load a byte-level ``tokenizers`` JSON definition or a SentencePiece model."""
    return (
        _load_byte_level_tokenizer(content.decode())
        if content.lstrip().startswith(b"{")
        else _load_sentencepiece_tokenizer(content)
    )


def _load_byte_level_tokenizer(tokenizer_json: str) -> ByteTokenizer:
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
    )
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    token_bytes = [b"?"] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(unicode_to_byte).encode(
            "latin-1", "replace"
        )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encode_with_eos(texts, tokenizer_json, 0)
        return np.delete(ids, offsets[1:] - 1), offsets - np.arange(len(offsets))

    return ByteTokenizer(encode, pa.array(token_bytes, pa.large_binary()))


def _load_sentencepiece_tokenizer(model: bytes) -> ByteTokenizer:
    processor = SentencePieceProcessor(model_proto=model)
    token_bytes = [
        _piece_bytes(processor, token_id) for token_id in range(len(processor))
    ]
    adjacency = _build_byte_adjacency(token_bytes)
    escaped_probe = f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARKER)
    if (
        processor.normalize(_NORMALIZATION_PROBE) == escaped_probe
        and not adjacency[ord("\n")].any()
    ):
        encode = _make_chunked_encoder(processor, adjacency)
    else:
        encode = _make_whole_text_encoder(processor)
    return ByteTokenizer(encode, pa.array(token_bytes, pa.large_binary()))


def _piece_bytes(processor: SentencePieceProcessor, token_id: int) -> bytes:
    piece = processor.id_to_piece(token_id)
    if processor.is_byte(token_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return piece.replace(_SPACE_MARKER, " ").encode()


def _build_byte_adjacency(token_bytes: list[bytes]) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that can be adjacent in a piece or UTF-8 character."""
    adjacency = np.zeros((256, 256), bool)
    for pair in {pair for piece in token_bytes for pair in pairwise(piece)}:
        adjacency[pair] = True
    adjacency[0x80:, 0x80:0xC0] = True
    return adjacency


def _make_chunked_encoder(
    processor: SentencePieceProcessor, adjacency: np.ndarray
) -> EncodeFn:
    """Build an encoder that splits where no piece can span and encodes each distinct chunk once."""
    # The model prepends a space to every input. A newline keeps it from merging with the chunk.
    n_prefix_tokens = len(processor.encode("\n"))

    def encode_chunks(chunks: list[str]) -> pa.Array:
        ids = processor.encode([f"\n{chunk}" for chunk in chunks], num_threads=1)
        return pc.list_slice(pa.array(ids, pa.list_(pa.int32())), n_prefix_tokens)

    chunk_encoder = ChunkEncoder(encode_chunks, by_words=False)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~adjacency.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = chunk_encoder.encode(binary_array(data, boundaries))
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    return encode


def _make_whole_text_encoder(processor: SentencePieceProcessor) -> EncodeFn:
    def encode_texts(texts: list[str]) -> pa.Array:
        ids = processor.encode(
            [text.removeprefix(" ") for text in texts], num_threads=1
        )
        return pa.array(ids, pa.list_(pa.int32()))

    return ChunkEncoder(encode_texts, by_words=False).encode
