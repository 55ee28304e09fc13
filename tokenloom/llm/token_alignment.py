"""Align the tokens of two tokenizers, per text and across the corpus.

Each tokenization of a text is a sparse token-by-byte incidence matrix. Multiplying one by the
transpose of the other gives an entry for each pair of tokens that *overlap*. Connected overlaps
form *groups*, which end at token boundaries common to both tokenizers. The product of the two
id-by-group incidence matrices then counts the *links*: pairs of token occurrences in the same
group. Links grow quadratically with group length, so they are counted per id pair and never
enumerated.

Alignment needs no shuffle. The corpus statistics shuffle only partial counts, so no id pair
becomes a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    try_validate_utf8,
    zeroifnull,
)

from tokenloom.llm.frames import map_column, temp_column_name, text_or_empty
from tokenloom.llm.kernels import arrays
from tokenloom.llm.kernels.sparse import Csr, sort_by_key
from tokenloom.llm.token_bytes import Tokens, load_tokenizer
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import materialize

# Optional columns that `align_tokens` can return in addition to the counts.
DETAIL_COLUMN_TYPES = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "overlaps": "array<struct<place_a: int, place_b: int, n_bytes: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, n_links: long>>",
}

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_PAIR_KEY_EXPR = "shiftleft(bigint(a_id), 32) + b_id"
# Bytes of text per matrix multiplication, chosen so the matrices fit in the CPU cache.
_MATRIX_BYTES = 2**17


def align_tokens(
    documents: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keys``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``details`` for each row.

    Each tokenizer is the path to a byte-level ``tokenizers`` file or a SentencePiece model. Both
    receive the text with a leading space and treat special-token strings as ordinary text. The
    available detail columns are:

    - ``ids_a``, ``ids_b``: the token ids from each tokenizer;
    - ``overlaps``: the zero-based positions and shared byte count of each overlapping token pair;
    - ``groups``: the ids in each group, formatted as ``a1,a2|b1;a3|b2,b3``;
    - ``links``: each linked id pair and its link count.

    A text yields no tokens (zero counts and empty details) if it is null, empty or invalid UTF-8,
    or if either tokenizer's tokens do not reconstruct its bytes. Texts and groups may be any
    length. Duplicate rows are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    if unknown := set(details) - DETAIL_COLUMN_TYPES.keys():
        raise ValueError(f"there are no details named {', '.join(sorted(unknown))}")
    files = [Path(path).read_bytes() for path in (tokenizer_a, tokenizer_b)]
    broadcast_files = documents.sparkSession.sparkContext.broadcast(files)
    column_names = [*_COUNT_COLUMNS, *details]

    def align_batch(texts: pa.Array) -> list[pa.Array]:
        (a, is_lossless_a), (b, is_lossless_b) = (
            load_tokenizer(file).tokenize(texts) for file in broadcast_files.value
        )
        if not (is_lossless := is_lossless_a & is_lossless_b).all():
            a, b = a.only(is_lossless), b.only(is_lossless)
        chunk_columns = []
        for chunk in arrays.slices(arrays.item_sizes(texts), _MATRIX_BYTES):
            alignment = _Alignment(a.part(chunk), b.part(chunk))
            chunk_columns.append(
                [pa.array(getattr(alignment, name)) for name in column_names]
            )
        return [pa.concat_arrays(chunks) for chunks in zip(*chunk_columns)]

    text = nullif(try_validate_utf8(text_or_empty()), lit(""))
    prefixed_text = coalesce(concat(lit(" "), text), lit(""))
    schema = ", ".join(
        f"{name} {DETAIL_COLUMN_TYPES.get(name, 'long')}" for name in column_names
    )
    return map_column(documents, keys, prefixed_text, align_batch, schema)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return ``a_id, b_id, n_documents, is_best`` for each distinct id pair in ``links``.

    ``is_best`` flags the pairs with the highest document count for their ``a_id``, including ties.
    These pairs form the mapping from one vocabulary to the other.
    """
    links_df = aligned_df.select(inline("links"))
    pairs_df = links_df.groupBy("a_id", "b_id").agg(count("*").alias("n_documents"))
    # Each window partition is bounded by the size of the second vocabulary.
    max_documents = F.max("n_documents").over(Window.partitionBy("a_id"))
    return pairs_df.withColumn("is_best", col("n_documents") == max_documents)


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with scores based on their frequency across the table.

    ``n_best`` counts the row's links whose pair is flagged ``is_best``, and ``count_sum`` sums
    ``n_documents`` over all its links; see ``count_pairs``. Both are 0 for rows without links, and
    overwrite existing columns with the same names. ``aligned_df`` is evaluated only once.
    """
    row_id_col = temp_column_name()
    input_df = aligned_df.drop("n_best", "count_sum")
    # Materialize the row ids before using them so that a task retry cannot change them.
    materialized_df = materialize(
        input_df.withColumn(row_id_col, monotonically_increasing_id()), "alignments"
    )
    pairs_df = count_pairs(materialized_df).selectExpr(
        f"{_PAIR_KEY_EXPR} AS pair", "n_documents", "is_best"
    )
    links_df = materialized_df.select(row_id_col, inline("links"))
    scores_df = (
        Lookup.stored(pairs_df, "pair")
        .join(links_df, _PAIR_KEY_EXPR, [row_id_col], "inner")
        .groupBy(row_id_col)
        .agg(
            expr("sum(if(is_best, n_links, 0)) AS n_best"),
            expr("sum(n_links * n_documents) AS count_sum"),
        )
    )
    result_df = (
        materialized_df.drop("links")
        .join(scores_df.hint("merge"), row_id_col, "left")
        .drop(row_id_col)
    )
    return result_df.withColumns(
        {name: zeroifnull(name) for name in ("n_best", "count_sum")}
    )


@dataclass(frozen=True)
class _Alignment:
    """Alignment of two tokenizations of the same texts. Public properties have a value per text."""

    a: Tokens
    b: Tokens

    @cached_property
    def _overlaps(self) -> Csr:
        """Matrix of the number of bytes each A token shares with each B token."""
        a, b = (
            Csr.of_ranges(arrays.lengths_to_offsets(side.lengths))
            for side in (self.a, self.b)
        )
        return a @ b.transposed()

    @cached_property
    def _groups(self) -> tuple[Csr, Csr]:
        """Group-by-token incidence matrices for A and B."""
        offsets = self._overlaps.offsets
        columns = self._overlaps.columns
        # An A token starts a group unless it begins in the B token where the previous one ended.
        group_starts = np.flatnonzero(arrays.is_run_start(columns)[offsets[:-1]])
        starts_a = np.append(group_starts, len(self.a.ids))
        starts_b = np.append(columns[offsets[group_starts]], len(self.b.ids))
        return Csr.of_ranges(starts_a), Csr.of_ranges(starts_b)

    @cached_property
    def _group_offsets(self) -> np.ndarray:
        return np.searchsorted(self._groups[0].offsets, self.a.offsets)

    @cached_property
    def _links(self) -> tuple[np.ndarray, Csr, np.ndarray]:
        """Each text's distinct A ids, their link counts by B id, and per-text entry offsets."""
        (groups_a, groups_b), n_groups = self._groups, self._groups[0].height
        text_id_keys, groups = sort_by_key(
            arrays.offsets_to_parent_indices(self.a.offsets) << 32 | self.a.ids,
            groups_a.rows,
        )
        is_new_key = arrays.is_run_start(text_id_keys)
        text_id_keys = text_id_keys[is_new_key]
        rows = np.cumsum(is_new_key) - 1
        id_group_matrix = Csr.of_entries(
            rows, groups, groups_a.values, len(text_id_keys), n_groups
        )
        width = int(self.b.ids.max(initial=0)) + 1
        links = id_group_matrix @ Csr.of_entries(
            groups_b.rows, self.b.ids, groups_b.values, n_groups, width
        )
        first_rows = np.searchsorted(text_id_keys >> 32, np.arange(len(self.a.offsets)))
        return text_id_keys.astype(np.int32), links, links.offsets[first_rows]

    @property
    def n_a(self) -> np.ndarray:
        return np.diff(self.a.offsets)

    @property
    def n_b(self) -> np.ndarray:
        return np.diff(self.b.offsets)

    @property
    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_offsets)

    @property
    def n_links(self) -> np.ndarray:
        _, links, offsets = self._links
        return np.diff(arrays.lengths_to_offsets(links.values)[offsets])

    @property
    def ids_a(self) -> pa.Array:
        return arrays.list_array(self.a.ids.astype(np.int32), self.a.offsets)

    @property
    def ids_b(self) -> pa.Array:
        return arrays.list_array(self.b.ids.astype(np.int32), self.b.offsets)

    @property
    def overlaps(self) -> pa.Array:
        matrix = self._overlaps
        text_indices = arrays.offsets_to_parent_indices(
            offsets := matrix.offsets[self.a.offsets]
        )
        return _struct_list_array(
            offsets,
            place_a=(matrix.rows - self.a.offsets[text_indices]).astype(np.int32),
            place_b=(matrix.columns - self.b.offsets[text_indices]).astype(np.int32),
            n_bytes=matrix.values.astype(np.int32),
        )

    @property
    def links(self) -> pa.Array:
        a_ids, links, offsets = self._links
        b_ids = links.columns.astype(np.int32)
        return _struct_list_array(
            offsets, a_id=a_ids[links.rows], b_id=b_ids, n_links=links.values
        )

    @property
    def groups(self) -> pa.Array:
        groups_a, groups_b = self._groups
        starts_a = groups_a.offsets
        starts_b = groups_b.offsets
        # Tokens from both sides in text order, as indices into the `_build_id_strings` table.
        codes = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        codes[groups_a.columns + starts_b[groups_a.rows]] = 4 * self.a.ids
        codes[groups_b.columns + starts_a[1:][groups_b.rows]] = 4 * self.b.ids
        codes[starts_a[1:] + starts_b[:-1]] += 1
        codes[starts_a[:-1] + starts_b[:-1]] += 2
        offsets = self.a.offsets + self.b.offsets
        codes[offsets[:-1][self.n_a > 0]] += 1
        id_strings = _build_id_strings(int(codes.max(initial=0) // 4).bit_length())
        data, byte_offsets = arrays.flatten_bytes(id_strings.take(codes))
        return (
            arrays.binary_array(data, byte_offsets[offsets])
            .cast(pa.binary())
            .view(pa.string())
        )


@lru_cache
def _build_id_strings(id_bits: int) -> pa.Array:
    """Build a lookup table with four delimiter-prefixed decimal strings per id.

    In order, they are used within a side, at the start of side B, at the start of a group, and at
    the start of a text.
    """
    id_strings = (
        f"{delimiter}{token_id}"
        for token_id in range(2**id_bits)
        for delimiter in (",", "|", ";", "")
    )
    return pa.array(id_strings, pa.large_string())


def _struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    return arrays.list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), offsets
    )
