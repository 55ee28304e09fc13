"""Plane file format: blocks of token ids, each transposed into byte or bit planes and compressed.

A plane holds the same byte or bit of every 32-bit id in a block. High-order planes are almost
constant, so they compress to nearly nothing regardless of vocabulary size. The file layout is:

1. one checksummed zstandard frame per plane per block, least significant plane first;
2. the chunk index: the offset of every frame and the end offset of the last, as 64-bit integers;
3. the trailer: total id count (64 bits), ids per block (32), planes per block (32), ``MAGIC``.

All integers are unsigned and little-endian. Only the last block may be partial.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"TLPLANE1"
PLANE_COUNTS = {"byte": 4, "bit": 32}

_TRAILER = struct.Struct("<QII8s")


def to_planes(ids: np.ndarray, plane_count: int) -> np.ndarray:
    """Transpose ids into byte or bit planes, returning one row of bytes per plane."""
    id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_count == PLANE_COUNTS["byte"]:
        return np.ascontiguousarray(id_bytes.T)
    bits = np.ascontiguousarray(np.unpackbits(id_bytes, axis=1, bitorder="little").T)
    return np.packbits(bits, axis=1, bitorder="little")


def from_planes(planes: list[np.ndarray], id_count: int) -> np.ndarray:
    """Reconstruct ids from their planes. This is the inverse of ``to_planes``."""
    if len(planes) == PLANE_COUNTS["byte"]:
        return np.stack(planes, axis=1).view("<u4").ravel()
    bits = [np.unpackbits(plane, count=id_count, bitorder="little") for plane in planes]
    return np.packbits(np.stack(bits, axis=1), bitorder="little").view("<u4")


class PlaneWriter:
    """Appends ids to a new plane file, buffering less than one block between calls."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, plane_count: int):
        self._stream = stream
        self._block_ids = block_ids
        self._plane_count = plane_count
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, "<u4")
        self._frame_offsets = [0]
        self.id_count = 0

    def append(self, ids: np.ndarray) -> None:
        self.id_count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        self._stream.write(np.array(self._frame_offsets, "<u8").tobytes())
        self._stream.write(
            _TRAILER.pack(self.id_count, self._block_ids, self._plane_count, MAGIC)
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        for plane in to_planes(block, self._plane_count):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._frame_offsets.append(self._frame_offsets[-1] + bytes_written)


def read_ids(file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
    """Return the ids in ``[start, stop)`` of a plane file, reading only the blocks needed."""
    index_end = file.size() - _TRAILER.size
    trailer = file.read_at(_TRAILER.size, max(index_end, 0))
    if index_end < 0 or not trailer.endswith(MAGIC):
        raise ValueError("not a complete plane file")
    id_count, block_ids, plane_count, _ = _TRAILER.unpack(trailer)
    if not 0 <= start <= stop <= id_count:
        raise ValueError(
            f"ids {start} to {stop} are not among the {id_count} of the file"
        )
    blocks = range(start // block_ids, -(-stop // block_ids))
    remaining_frames = (-(-id_count // block_ids) - blocks.start) * plane_count
    index_bytes = file.read_at(
        8 * (len(blocks) * plane_count + 1), index_end - 8 * (remaining_frames + 1)
    )
    offsets = np.frombuffer(index_bytes, "<u8").astype(np.int64)
    compressed = np.frombuffer(
        file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
    )
    frames = iter(np.split(compressed, offsets[1:] - offsets[0]))
    decompress = zstandard.ZstdDecompressor().decompress
    ids = [np.empty(0, "<u4")]
    for block in blocks:
        planes = [
            np.frombuffer(decompress(next(frames)), np.uint8)
            for _ in range(plane_count)
        ]
        ids.append(from_planes(planes, min(block_ids, id_count - block * block_ids)))
    return np.concatenate(ids)[start % block_ids :][: stop - start]
