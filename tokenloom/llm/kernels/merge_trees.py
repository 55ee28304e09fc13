"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

The leaf at each token's start position stores the key (rank, position), where rank is that of
merging the token with the next one. Internal nodes store the minimum of their children, so the root
is the leftmost pair with the lowest rank. A merge updates three leaves: the two merged tokens and
the preceding token. Encoding a piece of n bytes therefore takes O(n log n) time.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tokenloom.llm.kernels.arrays import (
    flatten_bytes,
    item_sizes,
    list_array,
    lengths_to_offsets,
)

# Sentinel for the rank of an unmergeable pair, and for the id at a position where no token starts.
NO_RANK = 2**24 - 1
# Pieces up to these widths are merged in vectorized batches, with one tree per piece. Longer pieces
# are rare, and array operations on a single tree would only add overhead.
_WIDTHS = (4, 8, 16, 32, 64)


class MergeTable:
    """A BPE vocabulary whose ranks serve as both token ids and merge priorities."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not 0 <= min(ranks.values()) <= max(ranks.values()) < NO_RANK:
            raise ValueError(f"ranks must lie between 0 and {NO_RANK - 1}")
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._merges = {
            ranks[token[:split]] << 24 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._pair_ranks = np.array([*self._merges.values(), NO_RANK], np.int32)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        size_buckets = np.where(
            vocab_ids < 0, np.searchsorted(_WIDTHS, item_sizes(pieces)), -1
        )
        encoded = [
            list_array(
                vocab_ids[vocab_ids >= 0],
                np.arange(np.count_nonzero(vocab_ids >= 0) + 1),
            )
        ]
        for bucket, width in enumerate(_WIDTHS):
            encoded.append(
                self.merge_many(pieces.filter(size_buckets == bucket), width)
            )
        long_pieces = pieces.filter(size_buckets == len(_WIDTHS)).to_pylist()
        encoded.append(pa.array(map(self.merge_one, long_pieces), pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(size_buckets, kind="stable"))
        )

    def merge_one(self, piece: bytes) -> list[int]:
        """Return the token ids of a single piece of any length."""
        size, merges = len(piece), self._merges
        # The last entry is a sentinel for positions beyond either end.
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), NO_RANK]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        no_merge_key = NO_RANK * size
        tree = [no_merge_key] * (2 * size + 2)

        def update_leaf(position: int) -> None:
            rank = merges.get(ids[position] << 24 | ids[next_pos[position]])
            node = size + position
            key = no_merge_key if rank is None else rank * size + position
            while node and tree[node] != key:
                tree[node] = key
                node, key = node >> 1, min(key, tree[node ^ 1])

        for position in range(size):
            update_leaf(position)
        while tree[1] < no_merge_key:
            rank, position = divmod(tree[1], size)
            right_pos = next_pos[position]
            ids[position], ids[right_pos] = rank, NO_RANK
            next_pos[position], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                position,
            )
            for changed_pos in (right_pos, position, max(prev_pos[position], 0)):
                update_leaf(changed_pos)
        return [token_id for token_id in ids if token_id != NO_RANK]

    def merge_many(self, pieces: pa.Array, width: int) -> pa.Array:
        """Vectorized ``merge_one`` for pieces of up to ``width`` bytes, which must be a power of two."""
        data, offsets = flatten_bytes(pieces)
        # Each array has one row of 2 * width elements per piece and is accessed by flat index.
        positions = np.arange(2 * width, dtype=np.int8)
        id_matrix = np.full((len(pieces), 2 * width), NO_RANK, np.int32)
        id_matrix[positions < np.diff(offsets)[:, None]] = self._byte_ids[data]
        trees = np.empty_like(id_matrix)
        ranks = self._ranks(
            id_matrix[:, :width].ravel(), id_matrix[:, 1 : width + 1].ravel()
        )
        trees[:, width:] = ranks.reshape(-1, width) * width + positions[:width]
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        ids, tree = id_matrix.ravel(), trees.ravel()
        next_pos = np.tile(positions + 1, len(pieces))
        prev_pos = np.tile(positions - 1, len(pieces))

        def update_leaves(row_starts: np.ndarray, position: np.ndarray) -> None:
            ranks = self._ranks(
                ids[row_starts + position],
                ids[row_starts + next_pos[row_starts + position]],
            )
            node = position.astype(np.intp) + width
            key = ranks * width + position
            tree[row_starts + node] = key
            for _ in range(width.bit_length() - 1):
                node, key = node >> 1, np.minimum(key, tree[row_starts + (node ^ 1)])
                tree[row_starts + node] = key

        row_starts = np.arange(len(pieces)) * 2 * width
        while len(row_starts := row_starts[tree[row_starts + 1] < NO_RANK * width]):
            rank, position = np.divmod(tree[row_starts + 1], width)
            right_pos = next_pos[row_starts + position]
            successor_pos = next_pos[row_starts + right_pos]
            ids[row_starts + position], ids[row_starts + right_pos] = rank, NO_RANK
            next_pos[row_starts + position], prev_pos[row_starts + successor_pos] = (
                successor_pos,
                position,
            )
            for changed_pos in (
                right_pos,
                position,
                np.maximum(prev_pos[row_starts + position], 0),
            ):
                update_leaves(row_starts, changed_pos)
        is_token = id_matrix != NO_RANK
        return list_array(id_matrix[is_token], lengths_to_offsets(is_token.sum(axis=1)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 24 | right)
        ]
