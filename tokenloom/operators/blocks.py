"""Order-dependent processing of files of any size, without assigning a whole file to one task.

A file's short lines are grouped, and its long lines split, into blocks of bounded byte size.
This is the only shuffle of the text, unless a job has to assemble whole sentences.
Each block's prefix summary (``carry``) describes all preceding blocks and is computed by a prefix
scan over one small summary per block. For corpora so large that even one file's summaries might not
fit in a task, the scan runs in two levels: within spans of blocks, then across spans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    expr,
    isnull,
    lead,
    shiftright,
)

from tokenloom.functions.text import split_on_sentence_marks, trim_line
from tokenloom.runtime import estimate_size_bytes, get_num_partitions

# Up to 2**9 short lines are shuffled as one line group (``parcel``), and a span holds 2**23 lines.
BLOCK_BITS = 9
SPAN_BITS = 23
SHORT_LINE_BYTES = 512
# Longer lines are split into chunks, each ending at the first space after this many characters.
CHUNK_CHARS = 2**14

# Corpus size in bytes above which the two-level scan over spans is used.
SPAN_THRESHOLD_SETTING = "spark.tokenloom.spanThresholdBytes"
DEFAULT_SPAN_THRESHOLD_BYTES = 4 * 2**30

_HAS_FILE_ID = "file_id IS NOT NULL"
_BLOCK_GROUP_KEYS = ["file_id", "parcel"]
BLOCK_KEYS = [*_BLOCK_GROUP_KEYS, "block"]

SummarizeFn = Callable[[DataFrame], DataFrame]
FoldFn = Callable[[WindowSpec], Column]
CombineFn = Callable[[Column, Column], Column]


def build_line_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate ``(file_id, line_no, line_text)`` into blocks and split them on sentence marks.

    Returns ``(file_id, parcel, block, pieces, n_marks)``. A file's text is its blocks ordered by
    ``block`` and joined with spaces, so a block's first piece may continue a sentence from the
    previous block, and its last piece is unterminated. Rows are deduplicated before the shuffle.

    Each chunk of a long line forms its own line group and block. The line leaves a null placeholder
    in the group of its neighboring short lines, which is split into separate blocks at that point.
    """
    gaps_expr = (
        "filter(sequence(-1, size(items)), place -> get(items, place).text IS NULL)"
    )
    line_runs = (
        _group_lines(lines)
        .selectExpr("*", f"{gaps_expr} AS gaps")
        .selectExpr("*", "posexplode(slice(gaps, 2, size(gaps))) AS (gap_no, stop)")
        .withColumn(
            "items", expr("slice(items, gaps[gap_no] + 2, stop - gaps[gap_no] - 1)")
        )
        .filter("size(items) > 0")
    )
    blocks = line_runs.select(
        *_BLOCK_GROUP_KEYS,
        expr("struct(items[0].line_no, parcel.chunk) AS block"),
        split_on_sentence_marks(array_join("items.text", " ")).alias("pieces"),
    )
    return blocks.selectExpr("*", "bigint(size(pieces) - 1) AS n_marks")


def file_checksums(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, checksum)`` over each file's distinct trimmed lines, shuffling only hashes."""
    hashes = _chunks(lines).selectExpr(
        "file_id", "xxhash64(file_id, chunk, line_no, text) AS hash"
    )
    return hashes.distinct().groupBy("file_id").agg(bit_xor("hash").alias("checksum"))


def partial_checksums(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, checksum)`` rows whose XOR per file equals ``file_checksums``.

    In the same plan as ``with_prefix_summary``, this reuses its shuffle and avoids a second scan.
    """
    item_hash = "xxhash64(file_id, parcel.chunk, item.line_no, item.text)"
    checksum = (
        f"aggregate(items, 0L, (others, item) -> others ^ {item_hash}) AS checksum"
    )
    return _group_lines(lines).filter(_HAS_FILE_ID).selectExpr("file_id", checksum)


def with_prefix_summary(
    blocks: DataFrame,
    summarize: SummarizeFn,
    fold_preceding: FoldFn,
    combine: CombineFn,
) -> DataFrame:
    """Add ``carry``, the summary of all preceding blocks in the file, and ``is_last``.

    Args:
        blocks: the output of ``build_line_blocks``.
        summarize: maps blocks to ``(*BLOCK_KEYS, summary)``.
        fold_preceding: aggregates the ``summary`` column over an ordered window's preceding rows.
        combine: merges two adjacent summaries, the earlier one first.
    """
    # Filter up front. Otherwise the optimizer adds this filter to only one side of the join, and
    # the text is shuffled once per side.
    blocks = blocks.filter(_HAS_FILE_ID)
    spark = blocks.sparkSession
    summaries = summarize(blocks)
    if estimate_size_bytes(blocks) <= int(
        spark.conf.get(SPAN_THRESHOLD_SETTING, str(DEFAULT_SPAN_THRESHOLD_BYTES))
    ):
        prefix_summaries = _prefix_scan(summaries, ["file_id"], "block", fold_preceding)
    else:
        prefix_summaries = _prefix_scan_by_spans(summaries, fold_preceding, combine)
    # A fixed partition count on this small side also stops AQE from coalescing the block partitions.
    # Their size understates the work, since blocks expand many times over into tokens and windows.
    summaries_by_group = (
        prefix_summaries.repartition(get_num_partitions(spark), *_BLOCK_GROUP_KEYS)
        .groupBy(*_BLOCK_GROUP_KEYS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(block, struct(carry, is_last)))) AS own"
            )
        )
    )
    joined = blocks.join(
        summaries_by_group.hint("shuffle_hash"), _BLOCK_GROUP_KEYS, "left"
    )
    return joined.withColumn("own", expr("own[block]")).select(*blocks.columns, "own.*")


def explode_pieces(blocks: DataFrame) -> DataFrame:
    """Explode ``pieces`` into ``piece_idx``, ``piece`` and ``is_closed`` (ends at a sentence mark)."""
    return (
        blocks.selectExpr("*", "posexplode(pieces) AS (piece_idx, piece)")
        .selectExpr("*", "piece_idx < n_marks AS is_closed")
        .drop("pieces")
    )


def _chunks(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, chunk, text)``. Chunk 0 is the whole line, or null if it is long."""
    chunks = f"regexp_extract_all(text, '(?s)(.{{1,{CHUNK_CHARS}}}+[^ ]*+) ?')"
    is_short = f"octet_length(text) <= {SHORT_LINE_BYTES}"
    parts = f"if({is_short}, array(text), array_prepend({chunks}, NULL))"
    trimmed = lines.select(
        "file_id", "line_no", trim_line(col("line_text")).alias("text")
    )
    return trimmed.selectExpr(
        "file_id", "line_no", f"posexplode({parts}) AS (chunk, text)"
    )


def _group_lines(lines: DataFrame) -> DataFrame:
    group_key = f"struct(if(chunk = 0, shiftright(line_no, {BLOCK_BITS}), line_no) AS place, chunk)"
    grouped = _chunks(lines).groupBy("file_id", expr(group_key).alias("parcel"))
    return grouped.agg(expr("sort_array(collect_set(struct(line_no, text))) AS items"))


def _prefix_scan(
    summaries: DataFrame,
    partition_cols: list[str],
    order_col: str,
    fold_preceding: FoldFn,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return summaries.withColumns(
        {
            "carry": fold_preceding(window),
            "is_last": isnull(lead(order_col).over(window)),
        }
    )


def _prefix_scan_by_spans(
    summaries: DataFrame, fold_preceding: FoldFn, combine: CombineFn
) -> DataFrame:
    span_keys = ["file_id", "span"]
    with_span = summaries.withColumn("span", shiftright("block.line_no", SPAN_BITS))
    block_prefixes = _prefix_scan(with_span, span_keys, "block", fold_preceding)
    span_summary = combine(col("carry"), col("summary")).alias("summary")
    span_summaries = block_prefixes.filter("is_last").select(*span_keys, span_summary)
    span_prefixes = _prefix_scan(
        span_summaries, ["file_id"], "span", fold_preceding
    ).selectExpr(*span_keys, "carry AS span_carry", "is_last AS is_last_span")
    return block_prefixes.join(
        span_prefixes.hint("shuffle_hash"), span_keys, "left"
    ).withColumns(
        {
            "carry": combine(col("span_carry"), col("carry")),
            "is_last": expr("is_last AND is_last_span"),
        }
    )
