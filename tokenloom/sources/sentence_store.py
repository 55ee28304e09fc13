"""An incrementally updated sentence table that accepts lines in any order.

Three keyed tables share one location: the sentences, their source lines, and the number of
sentence marks in each block of lines. For each file with new lines, the counts alone determine the
block range to recompute, its sentence index offset and which indices are already stored. A merge
therefore never looks up the sentences, and scans only the line buckets in the affected range.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tokenloom.functions.text import count_sentence_marks
from tokenloom.operators.blocks import BLOCK_BITS
from tokenloom.operators.lookup import Lookup
from tokenloom.operators.sentences import SENTENCE_KEYS, split_pieces, split_sentences
from tokenloom.runtime import alongside, materialize_with_metrics, scratch_scope
from tokenloom.sources.keyed_table import KeyedTable

# Low bits of the line number ignored when bucketing, so a large file spans many buckets.
SEGMENT_BITS = 14

_LINE_KEYS = ["file_id", "line_no"]
_BLOCK_KEYS = ["file_id", "block_no"]
_BLOCK_NO_EXPR = f"shiftright(line_no, {BLOCK_BITS})"
_BLOCK_RANGE_BYTES = 48


class SentenceStore:
    """Stores ``(file_id, sent_idx, sentence, is_closed)`` for all lines merged so far."""

    def __init__(self, spark: SparkSession, location: str):
        bucket_exprs = ["file_id", f"shiftright(line_no, {SEGMENT_BITS})"]
        self._lines = KeyedTable(spark, f"{location}/lines", bucket_by=bucket_exprs)
        self._marks = KeyedTable(spark, f"{location}/marks", bucket_by=["file_id"])
        self._sentences = KeyedTable(spark, location)

    def read(self) -> DataFrame:
        return self._sentences.read()

    @scratch_scope()
    def merge(self, lines: DataFrame, **commit_info: Any) -> None:
        """Merge ``(file_id, line_no, line_text)`` rows and commit sentences with ``commit_info``.

        Lines without a sentence mark affect only adjacent sentences. A new mark renumbers the rest
        of its file. Sentences are committed last and lines are deduplicated, so an interrupted
        merge can be completed by retrying it.
        """
        new_lines = lines.select(*_LINE_KEYS, "line_text")
        touched_blocks, (n_lines, n_blocks) = materialize_with_metrics(
            _aggregate_block_counts(new_lines),
            "touched-blocks",
            "nvl(sum(n_lines), 0)",
            "count(*)",
        )
        if self._sentences.exists():
            counts, changes = self._recut(new_lines, touched_blocks, n_blocks)
        else:
            counts = touched_blocks
            changes = split_sentences(new_lines)
        unique_lines = new_lines.dropDuplicates(_LINE_KEYS)
        mark_counts = counts.select(*_BLOCK_KEYS, "n_marks")
        with alongside(
            lines.sparkSession,
            lambda: self._lines.upsert(unique_lines, _LINE_KEYS, max_rows=n_lines),
            lambda: self._marks.upsert(mark_counts, _BLOCK_KEYS, max_rows=n_blocks),
        ) as pending_upserts:
            self._sentences.upsert(
                changes,
                SENTENCE_KEYS,
                "sentence IS NULL",
                after=pending_upserts,
                **commit_info,
            )

    def _recut(
        self, new_lines: DataFrame, touched_blocks: DataFrame, n_blocks: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return updated counts for ``touched_blocks`` and the sentences to upsert or delete."""
        touched_files = touched_blocks.groupBy("file_id").agg(
            expr("min(block_no) AS first_touched"),
            expr("max(block_no) AS last_touched"),
            expr("min(first_line) AS first_line"),
            expr("sum(n_marks) > 0 AS renumbers"),
        )
        stored_counts = self._marks.fetch(near=touched_files)
        known_blocks = stored_counts.unionByName(
            touched_blocks.selectExpr(*_BLOCK_KEYS, "0L AS n_marks")
        )
        blocks = _filter_by_files(
            known_blocks,
            Lookup.sized(touched_files, "file_id", n_blocks, _BLOCK_RANGE_BYTES),
        )
        block_ranges = Lookup.stored(
            _find_affected_block_ranges(blocks), "file_id", _BLOCK_RANGE_BYTES
        )

        in_range = (
            "block_no BETWEEN nvl(first_block, block_no) AND nvl(last_block, block_no)"
        )
        affected_blocks = _filter_by_files(stored_counts, block_ranges).filter(in_range)
        first_lines = affected_blocks.selectExpr(
            "file_id", f"shiftleft(block_no, {BLOCK_BITS}) AS line_no"
        )
        lines = self._lines.scan(near=first_lines).unionByName(new_lines)
        lines = _filter_by_files(
            lines.withColumn("block_no", expr(_BLOCK_NO_EXPR)), block_ranges
        ).filter(in_range)

        counts = _aggregate_block_counts(lines).join(
            touched_blocks, _BLOCK_KEYS, "semi"
        )
        return counts, _compute_sentence_changes(lines, block_ranges)


def _filter_by_files(df: DataFrame, file_lookup: Lookup) -> DataFrame:
    return file_lookup.join(df, "file_id", ["block_no"], "inner")


def _count_marks_per_line(lines: DataFrame) -> DataFrame:
    return lines.select(
        *_LINE_KEYS, count_sentence_marks(col("line_text")).alias("n_marks")
    ).distinct()


def _aggregate_block_counts(lines: DataFrame) -> DataFrame:
    return (
        _count_marks_per_line(lines)
        .groupBy("file_id", expr(_BLOCK_NO_EXPR).alias("block_no"))
        .agg(
            expr("sum(n_marks) AS n_marks"),
            expr("count(*) AS n_lines"),
            expr("min(line_no) AS first_line"),
        )
    )


def _find_affected_block_ranges(blocks: DataFrame) -> DataFrame:
    """Find the block range to recompute per touched file from the stored counts in ``blocks``.

    The range starts at the nearest preceding block with a sentence mark. It ends at the nearest
    following one, unless new marks renumber the rest of the file. A null bound means the start or
    end of the file.
    """
    preceding_filter = "FILTER (WHERE n_marks > 0 AND block_no < first_touched)"
    following_filter = (
        "FILTER (WHERE n_marks > 0 AND block_no > last_touched AND NOT renumbers)"
    )
    marks_before = f"sum(n_marks) {preceding_filter} - max_by(n_marks, block_no) {preceding_filter}"
    return blocks.groupBy("file_id").agg(
        expr(f"max(block_no) {preceding_filter} AS first_block"),
        expr(f"min(block_no) {following_filter} AS last_block"),
        expr(f"nvl({marks_before}, 0) AS marks_before"),
        expr("sum(n_marks) AS last_stored"),
        expr("min(first_line) AS first_line"),
    )


def _compute_sentence_changes(lines: DataFrame, block_ranges: Lookup) -> DataFrame:
    """Return each range's sentences from its first new line on; a null sentence marks a delete."""
    prefix_counts = _count_marks_per_line(lines.filter("line_no < first_line")).groupBy(
        "file_id"
    )
    prefix_counts = prefix_counts.agg(expr("sum(n_marks) AS n_settled"))
    bounds = block_ranges.table.join(prefix_counts, "file_id", "left")
    bounds_lookup = Lookup(bounds, "file_id", block_ranges.is_small, _BLOCK_RANGE_BYTES)
    return (
        bounds_lookup.join(split_pieces(lines), "file_id", ["sent_idx"])
        .filter("sent_idx >= nvl(n_settled, 0) AND (is_closed OR last_block IS NULL)")
        .withColumn("sent_idx", expr("marks_before + sent_idx"))
        .filter("sentence != '' OR sent_idx <= last_stored")
        .selectExpr(
            *SENTENCE_KEYS,
            "nullif(sentence, '') AS sentence",
            "if(sentence != '', is_closed, NULL) AS is_closed",
        )
    )
