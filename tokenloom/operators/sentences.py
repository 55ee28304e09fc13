"""Sentence segmentation for a corpus of file lines or whole documents.

``sent_idx`` is the zero-based index of each segment (``piece``) between sentence delimiters. Blank
segments consume an index but produce no row.
"""

import operator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, posexplode, trim

from tokenloom.functions import text
from tokenloom.operators.blocks import (
    BLOCK_KEYS,
    build_line_blocks,
    with_prefix_summary,
)
from tokenloom.operators.numbering import exclusive_prefix_sum

SENTENCE_KEYS = ["file_id", "sent_idx"]


def split_sentences(lines: DataFrame) -> DataFrame:
    """Split ``(file_id, line_no, line_text)`` into ``(file_id, sent_idx, sentence, is_closed)``.

    Sentences can span lines but not files. ``is_closed`` is false for the text after a file's last
    sentence delimiter.
    """
    return split_pieces(lines).filter("sentence != ''")


def split_pieces(lines: DataFrame) -> DataFrame:
    """Split lines like ``split_sentences``, but keep blank segments with an empty ``sentence``.

    Each block is split once and emits at most two rows: one with all its terminated segments and
    one with the unterminated trailing segment. Trailing segments are grouped with the row whose
    first segment completes them, so a task holds only one sentence and one block at a time.
    """
    segment_rows = """inline(array(
        struct(carry AS first_idx, slice(pieces, 1, n_marks) AS pieces, true AS is_closed),
        struct(carry + n_marks AS first_idx, slice(pieces, -1, 1) AS pieces, false AS is_closed)
    ))"""
    first_sentence = "array_join(slice(pieces, 1, n_blocks), ' ')"
    merged = (
        f"array_prepend(slice(pieces, n_blocks + 1, size(pieces)), {first_sentence})"
    )
    return (
        build_numbered_blocks(lines)
        .selectExpr("file_id", "block", segment_rows)
        .filter("size(pieces) > 0")
        .groupBy("file_id", "first_idx")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(block, pieces))).pieces) AS pieces"
            ),
            expr("int(count(*)) AS n_blocks"),
            expr("any(is_closed) AS is_closed"),
        )
        .selectExpr("*", f"posexplode({merged}) AS (place, piece)")
        .selectExpr(
            "file_id",
            "first_idx + place AS sent_idx",
            "trim(piece) AS sentence",
            "is_closed",
        )
    )


def build_numbered_blocks(lines: DataFrame) -> DataFrame:
    """Build line blocks with ``carry`` set to the ``sent_idx`` of each block's first segment."""
    return with_prefix_summary(
        build_line_blocks(lines),
        lambda blocks: blocks.selectExpr(*BLOCK_KEYS, "n_marks AS summary"),
        lambda window_spec: exclusive_prefix_sum("summary", window_spec),
        operator.add,
    )


def join_document_lines(documents: DataFrame) -> DataFrame:
    """Concatenate the lines of each ``(doc_id, text)`` row into ``(doc_id, n_lines, stitched)``."""
    return documents.select(
        "doc_id", text.split_lines(col("text")).alias("lines")
    ).select(
        "doc_id",
        array_size("lines").alias("n_lines"),
        text.concat_lines(col("lines")).alias("stitched"),
    )


def split_documents(documents: DataFrame) -> DataFrame:
    """Split ``(doc_id, text)`` into ``(doc_id, sent_idx, sentence)`` without a shuffle."""
    pieces = posexplode(text.split_on_sentence_marks(col("stitched"))).alias(
        "sent_idx", "piece"
    )
    return (
        join_document_lines(documents)
        .select("doc_id", pieces)
        .filter(text.has_words(col("piece")))
        .select("doc_id", col("sent_idx").cast("long"), trim("piece").alias("sentence"))
    )
