"""Token embeddings learned from a corpus with Hellinger PCA (Lebret and Collobert, 2014).

The co-occurrence matrix counts how often two tokens appear near each other in a sentence. A token's
vector is the element-wise square root of its row, projected onto the top principal components.
Tokens that appear in similar contexts therefore get similar vectors.

The corpus is scanned once to build the co-occurrence table. The components are computed by subspace
iteration (Halko, Martinsson and Tropp, 2011), where each step is a join and an aggregation on that
table. Only a few values per vocabulary token are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tokenloom.functions.tokenizer import vocabulary_of, vocabulary_size
from tokenloom.functions.vectors import fallback_vectors
from tokenloom.operators.embeddings import validate_matrix_size
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import materialize
from tokenloom.settings import (
    DEFAULT_FORMAT,
    DEFAULT_VECTORS,
    ExampleFormat,
    VectorSettings,
)

# Extra dimensions beyond the target rank, used to speed up convergence.
_OVERSAMPLING_DIMENSIONS = 7
# Products are summed as integer multiples of this step. Unlike floating-point sums, integer sums do
# not depend on task completion order, so the vectors are deterministic.
_QUANTIZATION_STEP = 2.0**-30


def cooccurrence_counts(
    runs: DataFrame, max_distance: int = DEFAULT_VECTORS.reach
) -> DataFrame:
    """Count how often each neighbour occurs up to ``max_distance`` positions before each token.

    ``runs`` is the output of ``encode_corpus`` with a window of at least ``max_distance``. Returns
    ``(token_id, neighbour_id, count)``. A row with a null neighbour holds the token's frequency.
    """
    tokens = runs.selectExpr(
        "concat(lead, tokens) AS ids", "size(lead) AS n_lead", "tokens"
    )
    tokens = tokens.selectExpr(
        "ids", "n_lead", "posexplode(tokens) AS (place, token_id)"
    )
    context = ", ".join(
        f"get(ids, n_lead + place - {lag})" for lag in range(1, max_distance + 1)
    )
    pairs = tokens.selectExpr(
        "token_id", f"posexplode(array(NULL, {context})) AS (distance, neighbour_id)"
    )
    valid_pairs = pairs.filter("distance = 0 OR neighbour_id IS NOT NULL")
    return valid_pairs.groupBy("token_id", "neighbour_id").count()


def train_token_vectors(
    runs: DataFrame,
    fmt: ExampleFormat = DEFAULT_FORMAT,
    settings: VectorSettings = DEFAULT_VECTORS,
) -> DataFrame:
    """Return ``(token_id, n_occurrences, vector)`` for every token in ``runs``, however rare.

    Vectors are normalized to the average norm of a fallback vector. A token with no neighbours, or
    with a negligible projection onto the components, gets its normalized fallback vector.
    """
    spark = runs.sparkSession
    width = fmt.embedding_width
    validate_matrix_size(
        spark, vocabulary_size(vocabulary_of(fmt)), width + _OVERSAMPLING_DIMENSIONS
    )
    counts = materialize(cooccurrence_counts(runs, settings.reach), "neighbour-counts")
    token_counts = counts.filter("neighbour_id IS NULL").toArrow().sort_by("token_id")
    ids = token_counts["token_id"].to_numpy()
    vectors = np.zeros((len(ids), width))
    if len(ids):
        projected = _RootCounts.of(counts, ids).principal_components(width, settings)
        vectors[:, : projected.shape[1]] = projected
    is_near_zero = np.linalg.norm(vectors, axis=1) < len(ids) * _QUANTIZATION_STEP
    vectors[is_near_zero] = fallback_vectors(
        ids[is_near_zero].tolist(), width, fmt.fill_seed
    )
    vectors *= np.sqrt(width) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return _create_vector_df(
        spark, vectors, token_id=ids, n_occurrences=token_counts["count"]
    )


@dataclass(frozen=True)
class _RootCounts:
    """A symmetric matrix of square-rooted co-occurrence counts in coordinate (COO) format."""

    cells: DataFrame
    ids: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, ids: np.ndarray) -> "_RootCounts":
        pairs = counts.filter("neighbour_id IS NOT NULL")
        symmetric_pairs = pairs.union(pairs.select("neighbour_id", "token_id", "count"))
        sqrt_count = expr("sqrt(sum(count)) AS root")
        cells = symmetric_pairs.groupBy("token_id", "neighbour_id").agg(sqrt_count)
        return cls(materialize(cells, "profiles"), ids)

    def principal_components(self, count: int, settings: VectorSettings) -> np.ndarray:
        """Project each row onto the top ``count`` principal components, or all if fewer exist."""
        shape = len(self.ids), count + _OVERSAMPLING_DIMENSIONS
        sketch = np.random.default_rng(settings.seed).normal(size=shape)
        for _ in range(settings.iterations):
            sketch = self.times(np.linalg.qr(sketch).Q)
        left_vectors, singular_values, _ = np.linalg.svd(sketch, full_matrices=False)
        return (left_vectors * singular_values)[:, :count]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Right-multiply by a dense matrix that has one row per token id."""
        width = matrix.shape[1]
        table = _create_vector_df(self.cells.sparkSession, matrix, id=self.ids)
        lookup = Lookup.sized(table, "id", len(self.ids), 8 * width)
        sums = (
            f"sum(bigint(root * vector[{i}] / {_QUANTIZATION_STEP!r}D))"
            for i in range(width)
        )
        result = (
            lookup.join(self.cells, "neighbour_id", ["token_id"], "inner")
            .groupBy("token_id")
            .agg(expr(f"array({', '.join(sums)}) AS units"))
            .toArrow()
        )
        product = np.zeros_like(matrix)
        quantized = (
            result["units"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        )
        product[np.searchsorted(self.ids, result["token_id"].to_numpy())] = (
            quantized * _QUANTIZATION_STEP
        )
        return product


def _create_vector_df(
    spark: SparkSession, vectors: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    vector_array = pa.ListArray.from_arrays(offsets, vectors.ravel())
    return spark.createDataFrame(pa.table({**columns, "vector": vector_array}))
