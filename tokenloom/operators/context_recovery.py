"""Recover the context token ids from the features of stored examples.

After subtracting the positional encoding, a slot's vector equals an embedding up to rounding error.
Matching it is a multidimensional range join, which a grid index turns into an equi-join: each
embedding is indexed in every cell within its tolerance, and each slot probes only its own cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tokenloom.functions.tokenizer import vocabulary_of
from tokenloom.functions.vectors import positional_terms
from tokenloom.operators.decoding import with_pieces
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import materialize_with_metrics, union_all
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat

DEFAULT_TOLERANCE = 1e-5
NO_MATCH = -1
UNKNOWN_PIECE = "<unk>"

# Chosen so that few vectors span multiple cells and few vectors share a cell.
_CELL_WIDTH_IN_TOLERANCES = 64
# Index only the leading dimensions to bound the number of cells per vector.
_GRID_DIMENSIONS = 6


def recover_contexts(
    examples: DataFrame,
    keys: Sequence[str],
    vectors: DataFrame,
    fmt: ExampleFormat = DEFAULT_FORMAT,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Add ``context``, ``n_unmatched`` and ``pieces`` to valid examples with unique ``keys``.

    A row of ``vectors(token_id, vector)`` matches a slot if every element is within ``tolerance``.
    Each slot gets the lowest matching id, or ``NO_MATCH`` if there is none (e.g. the token used a
    fallback vector). If most slots are unmatched, the dataset was built from a different embedding
    file. ``pieces`` holds the individually decoded ids, with ``UNKNOWN_PIECE`` for ids outside the
    vocabulary.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    width = fmt.embedding_width
    terms = positional_terms(fmt.positions, fmt).tolist()
    slot_exprs = [
        [
            f"(features[{slot * width + dim}] - {term!r}D)"
            for dim, term in enumerate(row)
        ]
        for slot, row in enumerate(terms)
    ]
    grid = _build_grid_index(with_pieces(vectors, vocabulary_of(fmt)), width, tolerance)
    splits = grid.divide(
        examples, [_grid_cell_expr(slot, tolerance) for slot in slot_exprs]
    )
    return union_all(
        [
            _match_slots_to_tokens(*split, keys, slot_exprs, tolerance)
            for split in splits
        ]
    )


def _grid_coordinate_expr(value_expr: str, tolerance: float) -> str:
    """Return SQL for a non-decreasing grid coordinate, kept as a double to avoid overflow."""
    return f"rint({value_expr} / {_CELL_WIDTH_IN_TOLERANCES * tolerance!r}D) + 0D"


def _grid_cell_expr(elements: Sequence[str], tolerance: float) -> str:
    coordinates = (
        _grid_coordinate_expr(element, tolerance)
        for element in elements[:_GRID_DIMENSIONS]
    )
    return f"xxhash64({', '.join(coordinates)})"


def _build_grid_index(vectors: DataFrame, width: int, tolerance: float) -> Lookup:
    """Build a ``(cell, candidates)`` lookup of deduplicated vectors, sorted by ascending id."""
    entries = vectors.groupBy("vector").agg(
        expr("min(struct(token_id, piece)) AS token")
    )
    coord_cols = [f"_at{dim}" for dim in range(min(width, _GRID_DIMENSIONS))]
    for dim, col_name in enumerate(coord_cols):
        # Use twice the tolerance so that rounding errors cannot exclude a match.
        bounds = (f"(vector[{dim}] {sign} {2 * tolerance!r}D)" for sign in "-+")
        coords = ", ".join(_grid_coordinate_expr(bound, tolerance) for bound in bounds)
        entries = entries.selectExpr(
            "*", f"explode(array_distinct(array({coords}))) AS {col_name}"
        )
    cells = entries.groupBy(xxhash64(*coord_cols).alias("cell")).agg(
        expr("sort_array(collect_list(struct(token, vector))) AS candidates")
    )
    cell_bytes = f"int(nvl(avg(size(candidates)), 0) * {8 * width + 96})"
    grid_df, size_metrics = materialize_with_metrics(
        cells, "vector-grid", "count(*)", cell_bytes
    )
    return Lookup.sized(grid_df, "cell", *size_metrics)


def _match_slots_to_tokens(
    examples: DataFrame,
    grid: Lookup,
    keys: Sequence[str],
    slot_exprs: list[list[str]],
    tolerance: float,
) -> DataFrame:
    df, match_exprs = examples, []
    for slot, elements in enumerate(slot_exprs):
        joined = grid.join(df, _grid_cell_expr(elements, tolerance), keys)
        df = joined.withColumnRenamed("candidates", f"_candidates{slot}")
        within_tolerance = " AND ".join(
            f"abs(candidate.vector[{dim}] - {element}) <= {tolerance!r}D"
            for dim, element in enumerate(elements)
        )
        match_exprs.append(
            f"get(filter(_candidates{slot}, candidate -> {within_tolerance}), 0).token"
        )
    return df.selectExpr(
        *examples.columns, f"array({', '.join(match_exprs)}) AS _tokens"
    ).selectExpr(
        *examples.columns,
        f"transform(_tokens, token -> nvl(token.token_id, {NO_MATCH})) AS context",
        "size(filter(_tokens, token -> token IS NULL)) AS n_unmatched",
        f"transform(_tokens, token -> nvl(token.piece, '{UNKNOWN_PIECE}')) AS pieces",
    )
