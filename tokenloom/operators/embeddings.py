"""Join embeddings to token occurrences and assemble them into model features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from tokenloom.functions.tokenizer import vocabulary_of, vocabulary_size
from tokenloom.functions.vectors import (
    fallback_vector,
    token_to_label,
    concat_with_positional_encoding,
    positional_terms,
)
from tokenloom.operators.embedding_file import load_vectors
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import materialize_with_metrics, get_positive_int_conf, union_all
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat

# Maximum number of vector elements to collect into one matrix. Defaults to 1 GiB of doubles.
MATRIX_LIMIT_SETTING = "spark.tokenloom.maxMatrixSize"
MAX_MATRIX_SIZE = 2**27


@dataclass(frozen=True)
class Embeddings:
    """Maps each token id to its vector in the embedding file, or to a seeded random fallback.

    In all methods, ``keys`` are the columns that uniquely identify a row.

    Attributes:
        table: ``(token_id, vector, is_oov)`` for all ids in the file or the vocabulary, so that
            nearly all fallback vectors are generated once rather than per occurrence.
        max_rows: returns an upper bound on the table's row count. Only called for joins.
        digest: the ``checksum``, set once the table is materialized.
    """

    table: DataFrame
    fmt: ExampleFormat
    max_rows: Callable[[], int]
    digest: str | None = None

    @classmethod
    def from_lines(
        cls, lines: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT, strict: bool = False
    ) -> "Embeddings":
        """Lazily build embeddings from the ``(line_no, line_text)`` rows of an embedding file.

        With ``strict``, the file is validated eagerly and an invalid line raises an error.
        """
        id_count = _text_token_id_bound(fmt)
        all_ids = lines.sparkSession.range(id_count).selectExpr("int(id) AS token_id")
        file_vectors = load_vectors(lines, fmt.embedding_width, strict)
        table = file_vectors.join(all_ids, "token_id", "full").select(
            "token_id",
            coalesce("vector", _fill_vector_for_key(fmt, "token_id")).alias("vector"),
            isnull("vector").alias("is_oov"),
        )
        return cls(table, fmt, lambda: lines.count() + id_count)

    def for_text(self) -> "Embeddings":
        """Filter to the ids that text can encode to, which bounds the size without a count job."""
        id_count = _text_token_id_bound(self.fmt)
        table = self.table.filter(f"token_id < {id_count}")
        return replace(self, table=table, max_rows=lambda: id_count)

    def materialized(self) -> "Embeddings":
        """Materialize the table for reuse, computing its row count and checksum in one pass."""
        if self.digest:
            return self
        checksum_expr = "nvl(bit_xor(if(is_oov, 0, xxhash64(token_id, vector))), 0)"
        table, (count, digest) = materialize_with_metrics(
            self.table, "embeddings", "count(*)", checksum_expr
        )
        return Embeddings(table, self.fmt, lambda: count, f"{digest % 2**64:016x}")

    @property
    def checksum(self) -> str:
        """Checksum of the file's vectors, independent of line order, words and rejected lines."""
        return self.materialized().digest

    @cached_property
    def lookup(self) -> Lookup:
        return Lookup.sized(
            self.table, "token_id", self.max_rows(), 8 * self.fmt.embedding_width
        )

    def require_format(self, fmt: ExampleFormat) -> None:
        """Raise ``ValueError`` unless these embeddings match a model or training set's ``fmt``."""
        if fmt != self.fmt:
            raise ValueError(f"the embeddings were prepared for {self.fmt}, not {fmt}")

    def find(self, occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join on ``token_id`` to add ``is_oov`` and the file's ``vector`` (null if missing)."""
        return self.lookup.join(occurrences, "token_id", keys).withColumns(
            {
                "vector": expr("if(is_oov, NULL, vector)"),
                "is_oov": expr(_is_missing_expr("is_oov")),
            }
        )

    def attach(self, occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``find``, but use a fallback vector instead of null."""
        vector = self._filled("vector", "is_oov", "token_id", keys)
        return self.lookup.join(occurrences, "token_id", keys).withColumns(
            {"vector": vector, "is_oov": expr(_is_missing_expr("is_oov"))}
        )

    def features(
        self, contexts: DataFrame, keys: Sequence[str], positions: str
    ) -> DataFrame:
        """Add ``features`` and ``missing_ids`` to rows that have a ``context``.

        ``features`` concatenates the context's vectors and adds the positional encoding selected
        by ``positions``. Using one join per slot avoids exploding and regrouping the contexts, and
        all joins reuse one broadcast. If the table is too large to broadcast, only its hot entries
        are broadcast, and only contexts with a cold token are shuffled. A null context yields null
        in both columns.
        """
        slot_exprs = [f"context[{slot}]" for slot in range(self.fmt.window)]
        splits = self.lookup.divide(contexts, slot_exprs)
        return union_all([self._features(*split, keys, positions) for split in splits])

    def _features(
        self, contexts: DataFrame, lookup: Lookup, keys: Sequence[str], positions: str
    ) -> DataFrame:
        df, vectors, missing_id_exprs = contexts, {}, []
        for slot in range(self.fmt.window):
            token_id_expr = f"context[{slot}]"
            vector_col = f"_vector{slot}"
            is_oov_col = f"_is_oov{slot}"
            joined = lookup.join(df, token_id_expr, keys)
            df = joined.withColumnsRenamed({"vector": vector_col, "is_oov": is_oov_col})
            vectors[vector_col] = self._filled(
                vector_col, is_oov_col, token_id_expr, [*keys, str(slot)]
            )
            missing_id_exprs.append(
                f"if({_is_missing_expr(is_oov_col)}, {token_id_expr}, NULL)"
            )
        features = concat_with_positional_encoding(
            list(vectors), positional_terms(positions, self.fmt)
        )
        missing_ids = expr(f"array_compact(array({', '.join(missing_id_exprs)}))")
        has_context = isnotnull("context")
        # Apply fallbacks after the last join so whole-stage codegen can fuse all the joins.
        return df.withColumns(vectors).select(
            *contexts.columns,
            when(has_context, features).alias("features"),
            when(has_context, missing_ids).alias("missing_ids"),
        )

    def examples(self, windows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Convert windows ``(*keys, context, target)`` to examples ``(*keys, features, label)``."""
        label = token_to_label(col("target"), self.fmt.class_count)
        featurized = self.features(windows, keys, self.fmt.positions)
        return featurized.select(*keys, "features", label.alias("label"))

    @cached_property
    def matrix(self) -> tuple[np.ndarray, np.ndarray]:
        """The vectors and ``is_oov`` flags, indexed by id, for all ids a prompt can encode to.

        Their size depends on the vocabulary, not on the size of the embedding file.
        """
        id_count = _text_token_id_bound(self.fmt)
        width = self.fmt.embedding_width
        validate_matrix_size(self.table.sparkSession, id_count, width)
        entries = self.for_text().table.toArrow().sort_by("token_id")
        vectors = entries["vector"].combine_chunks().flatten().to_numpy()
        return vectors.reshape(id_count, width), entries["is_oov"].to_numpy()

    def _filled(
        self,
        vector_col: str,
        is_oov_col: str,
        token_id_expr: str,
        occurrence_keys: Sequence[str],
    ) -> Column:
        if self.fmt.fill == "token":
            return coalesce(vector_col, _fill_vector_for_key(self.fmt, token_id_expr))
        fallback = when(
            expr(_is_missing_expr(is_oov_col)),
            _fill_vector_for_key(self.fmt, *occurrence_keys),
        )
        return fallback.otherwise(col(vector_col))


def validate_matrix_size(spark: SparkSession, count: int, width: int) -> None:
    """Raise ``ValueError`` if a ``count`` by ``width`` matrix exceeds the configured size limit."""
    if count * width > get_positive_int_conf(
        spark, MATRIX_LIMIT_SETTING, MAX_MATRIX_SIZE
    ):
        raise ValueError(
            f"{count} vectors of width {width} are too large for {MATRIX_LIMIT_SETTING}"
        )


def _is_missing_expr(is_oov_col: str) -> str:
    """Return SQL that treats a null flag (an id with no match in the join) as missing."""
    return f"coalesce({is_oov_col}, true)"


def _fill_vector_for_key(fmt: ExampleFormat, *key: str) -> Column:
    return fallback_vector(key, fmt.embedding_width, fmt.fill_seed)


def _text_token_id_bound(fmt: ExampleFormat) -> int:
    """Return the exclusive upper bound on token ids in a context built from text."""
    return max(vocabulary_size(vocabulary_of(fmt)), fmt.pad_id + 1)
