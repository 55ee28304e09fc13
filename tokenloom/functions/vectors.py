"""Fallback embeddings, positional encodings and label encoding."""

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    expr,
    get,
    lit,
    pmod,
    struct,
    zip_with,
)

from tokenloom.functions.arrays import MAX_UNROLLED_ELEMENTS
from tokenloom.settings import (
    DEFAULT_FORMAT,
    POSITION_VARIANTS,
    ExampleFormat,
    require_one_of,
)

# Wavelength base for sinusoidal positional encoding (Vaswani et al., 2017).
POSITION_BASE = 10_000


def fallback_vector(key_exprs: Sequence[str], width: int, seed: int) -> Column:
    """Generate a standard-normal vector determined by ``seed`` and the SQL ``key_exprs``.

    Element ``i`` is the Box-Muller transform of two uniform numbers from the MD5 digest of
    ``seed:key:i``, so values are reproducible across task retries, runs and engines.
    """
    hash_input = f"concat_ws(':', {seed}, {', '.join(key_exprs)}, element)"
    digests = f"transform(sequence(0, {width - 1}), element -> md5({hash_input}))"
    u1, u2 = (
        f"(bigint(conv(substr(digest, {start}, 8), 16, 10)) + 0.5D) / {2**32}"
        for start in (1, 9)
    )
    normal = f"sqrt(-2 * ln({u1})) * cos(2 * pi() * ({u2}))"
    return expr(f"transform({digests}, digest -> {normal})")


def fallback_vectors(keys: Sequence[str], width: int, seed: int) -> np.ndarray:
    """Compute ``fallback_vector`` in NumPy, one row per key. Key parts must be colon-separated."""
    hash_inputs = (
        f"{seed}:{key}:{element}".encode() for key in keys for element in range(width)
    )
    digests = b"".join(
        hashlib.md5(data, usedforsecurity=False).digest() for data in hash_inputs
    )
    u1, u2, *_ = (np.frombuffer(digests, ">u4").reshape(-1, 4).T + 0.5) / 2**32
    return (np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)).reshape(-1, width)


def positional_terms(variant: str, fmt: ExampleFormat = DEFAULT_FORMAT) -> np.ndarray:
    """Return the positional encoding matrix, indexed by context position and embedding dimension.

    ``sine`` uses a sine with a different wavelength per dimension, ``interleaved`` uses the sine
    and cosine of one wavelength per pair of dimensions, and ``none`` is all zeros.
    """
    require_one_of(POSITION_VARIANTS, variant=variant)
    width = fmt.embedding_width
    positions, dims = np.mgrid[: fmt.window, :width]
    if variant == "none":
        return np.zeros(positions.shape)
    if variant == "sine":
        return np.sin(positions / POSITION_BASE ** (2 * dims / width))
    angles = positions / POSITION_BASE ** (2 * (dims // 2) / width)
    return np.where(dims % 2 == 0, np.sin(angles), np.cos(angles))


def add_positional_encoding(
    vector: Column | str, position: Column | str, encodings: np.ndarray
) -> Column:
    """Add the row of ``encodings`` at ``position`` to a vector."""
    return _add(vector, get(array(*map(_array_literal, encodings)), position))


def concat_with_positional_encoding(
    vector_cols: Sequence[str], encodings: np.ndarray
) -> Column:
    """Concatenate the vector columns, adding the corresponding row of ``encodings`` to each."""
    if encodings.size > MAX_UNROLLED_ELEMENTS:
        return _add(concat(*vector_cols), _array_literal(encodings.ravel()))
    elements = [
        f"{name}[{index}] + {term!r}D"
        for name, row in zip(vector_cols, encodings.tolist(), strict=True)
        for index, term in enumerate(row)
    ]
    return expr(f"array({', '.join(elements)})")


def token_to_label(target: Column, class_count: int | Column) -> Column:
    """Map a target token id to its class, modulo ``class_count``. Larger ids collide with lower ones."""
    return pmod(target, lit(class_count))


def one_hot(label: Column, class_count: int) -> Column:
    """One-hot encode a label as the sparse vector ``struct(size, indices, values)``."""
    return struct(
        lit(class_count).alias("size"),
        array(label).alias("indices"),
        array(lit(1.0)).alias("values"),
    )


def dense_one_hot(label: Column, class_count: int) -> Column:
    """One-hot encode a label as a dense array of length ``class_count``."""
    zero = lit(0.0)
    return concat(
        array_repeat(zero, label),
        array(lit(1.0)),
        array_repeat(zero, class_count - 1 - label),
    )


def _array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")


def _add(left: Column | str, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)
