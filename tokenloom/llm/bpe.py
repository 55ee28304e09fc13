"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle.

The vocabulary is a rank file with one base64 token and its rank per line. It is read on the driver
and broadcast. Token ids match tiktoken without special tokens, except for recently added Unicode
letters that only one of the two regex engines recognizes.
"""

import base64
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tokenloom.llm.frames import map_column, valid_utf8_text
from tokenloom.llm.kernels import arrays
from tokenloom.llm.kernels.chunks import SPLIT_PATTERN, ChunkEncoder
from tokenloom.llm.kernels.merge_trees import MergeTable


def encode_documents(
    documents_df: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each document, returning the ``keys`` columns and ``ids``.

    BPE merges are applied to each match of ``pattern`` independently. Null and empty texts produce
    no ids, and invalid UTF-8 is replaced with U+FFFD. Texts and words may have any length.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    broadcast_ranks = documents_df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [
            arrays.list_array(
                *_build_encoder(broadcast_ranks.value, pattern).encode(texts)
            )
        ]

    return map_column(documents_df, keys, valid_utf8_text(), encode, "ids array<int>")


def decode_documents(
    encoded_df: DataFrame, rank_file: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` to bytes, returning the ``keys`` columns and ``decoded``.

    A null array is treated as empty. An array containing a null or unknown id decodes to null.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        return [
            _decode(
                _load_merge_table(broadcast_ranks.value),
                *arrays.flatten_lists(id_lists)
            )
        ]

    return map_column(encoded_df, keys, col("ids"), decode, "decoded binary")


def round_trip(
    documents_df: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode and then decode each document in a single pass, to validate a vocabulary.

    Returns ``keys``, ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
    """
    broadcast_ranks = documents_df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = _build_encoder(broadcast_ranks.value, pattern).encode(texts)
        packed_ids = arrays.binary_array(ids.astype("<u4"), offsets).cast(pa.binary())
        return [
            packed_ids,
            _decode(_load_merge_table(broadcast_ranks.value), pa.array(ids), offsets),
        ]

    schema = "packed_ids binary, decoded binary"
    return map_column(documents_df, keys, valid_utf8_text(), encode_and_decode, schema)


@lru_cache(maxsize=1)
def _load_merge_table(rank_data: bytes) -> MergeTable:
    entries = (line.rpartition(b" ") for line in rank_data.splitlines() if line)
    return MergeTable(
        {base64.b64decode(token): int(rank) for token, _, rank in entries}
    )


@lru_cache(maxsize=1)
def _build_encoder(rank_data: bytes, pattern: str) -> ChunkEncoder:
    merge_table = _load_merge_table(rank_data)
    split_regex = regex.compile(pattern)
    if split_regex.groups:
        raise ValueError("the split pattern must not have capturing groups")

    def encode_chunks(chunks: list[str]) -> pa.Array:
        matches = list(map(split_regex.findall, chunks))
        pieces = pa.array(list(chain.from_iterable(matches)), pa.string())
        ids = merge_table.encode(pieces.cast(pa.binary()))
        chunk_offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, matches), np.int64)
        )
        return arrays.list_array(ids.values, ids.offsets.to_numpy()[chunk_offsets])

    return ChunkEncoder(encode_chunks, by_words=pattern == SPLIT_PATTERN)


def _decode(merge_table: MergeTable, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(merge_table.tokens)))
    tokens = merge_table.tokens.take(pc.if_else(in_range, ids, None))
    data, token_offsets = arrays.flatten_bytes(tokens)
    decoded = arrays.binary_array(data, token_offsets[offsets]).cast(pa.binary())
    unknown_counts = arrays.count_per_segment(np.asarray(tokens.is_null()), offsets)
    return pc.if_else(unknown_counts == 0, decoded, None)
