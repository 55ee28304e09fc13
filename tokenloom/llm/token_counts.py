"""Compute document lengths in flat token files, which have separator ids but no index.

Files are scanned in blocks, so any number of tasks can read one file. Each block reports only its
separator positions. A prefix scan over one summary row per block then gives each block the number
of documents that ended before it and the end position of the last one, which handles documents
spanning any number of blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, expr, lag, lit, raise_error, when

from tokenloom.llm.kernels.arrays import list_array
from tokenloom.llm.task_files import open_file
from tokenloom.operators.numbering import exclusive_prefix_sum
from tokenloom.runtime import Batches, map_batches, materialize, repartition_by_keys
from tokenloom.settings import require_at_least

IDS_PER_BLOCK = 2**22


def count_tokens(
    spark: SparkSession,
    location: str,
    separator: int,
    id_bytes: int = 2,
    block_ids: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Return ``file, doc_no, start, n_tokens, terminated`` for each document at ``location``.

    Files contain little-endian unsigned ids of ``id_bytes`` bytes each. ``doc_no`` and ``start``
    are zero-based within each file. ``n_tokens`` excludes the separator, so consecutive separators
    produce an empty document. Ids after a file's last separator form a document with
    ``terminated`` set to false. Empty files and directories yield no documents. A file truncated
    in the middle of an id raises an error.
    """
    require_at_least(1, block_ids=block_ids)
    if id_bytes not in (2, 4) or not 0 <= separator < 256**id_bytes:
        raise ValueError(
            "ids must have 2 or 4 bytes, and the separator must be such an id"
        )
    scan = partial(_scan_blocks, separator=separator, id_bytes=id_bytes)
    blocks_df = repartition_by_keys(
        _plan_blocks(spark, location, id_bytes, block_ids), "file", "first"
    )
    schema = "file string, first long, file_ids long, n_ends long, last_end long, ends array<long>"
    separators_df = materialize(map_batches(blocks_df, scan, schema), "separators")

    file_window = Window.partitionBy("file").orderBy("first")
    block_offsets_df = separators_df.select(
        "file",
        "first",
        exclusive_prefix_sum("n_ends", file_window).alias("documents_before"),
        lag("last_end", default=-1).over(file_window).alias("end_before"),
    )
    previous_ends_expr = "slice(array_prepend(ends, end_before), 1, size(ends))"
    documents = separators_df.join(block_offsets_df, ["file", "first"]).selectExpr(
        "file",
        "file_ids",
        "documents_before",
        f"posexplode(arrays_zip({previous_ends_expr}, ends)) AS (place, span)",
    )
    return documents.selectExpr(
        "file",
        "documents_before + place AS doc_no",
        "span.`0` + 1 AS start",
        "span.ends - span.`0` - 1 AS n_tokens",
        "span.ends < file_ids AS terminated",
    )


def _plan_blocks(
    spark: SparkSession, location: str, id_bytes: int, block_ids: int
) -> DataFrame:
    """Return ``file, first, stop, file_ids`` for each block, using only the file sizes."""
    listing_df = spark.read.format("binaryFile").load(location)
    truncation_error = raise_error(concat(col("path"), lit(" ends inside a token id")))
    is_aligned = col("length") % id_bytes == 0
    n_ids = when(is_aligned, expr(f"length div {id_bytes}")).otherwise(truncation_error)
    files_df = listing_df.filter("length > 0").select(
        col("path").alias("file"), n_ids.alias("file_ids")
    )
    block_starts_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, file_ids - 1, {block_ids}L)) AS first"
    )
    return block_starts_df.selectExpr(
        "*", f"least(first + {block_ids}, file_ids) AS stop"
    )


def _scan_blocks(batches: Batches, separator: int, id_bytes: int) -> Batches:
    """Yield one row per block in which documents end, with their end positions in the file."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        start, stop = block["first"], block["stop"]
        with open_file(block["file"]) as file:
            content = file.read_at((stop - start) * id_bytes, start * id_bytes)
        is_separator = (
            np.frombuffer(content, f"<u{id_bytes}", stop - start) == separator
        )
        ends = np.flatnonzero(is_separator) + start
        if stop == block["file_ids"] and not is_separator[-1]:
            ends = np.append(ends, stop)
        if len(ends):
            yield pa.record_batch(
                {
                    "file": [block["file"]],
                    "first": [start],
                    "file_ids": [block["file_ids"]],
                    "n_ends": [len(ends)],
                    "last_end": ends[-1:],
                    "ends": list_array(ends, np.array([0, len(ends)])),
                }
            )
