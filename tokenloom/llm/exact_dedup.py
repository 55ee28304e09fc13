"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. The *directory* maps the leading bits of a key to a bucket. It
doubles whenever a bucket exceeds its capacity, and that bucket splits on one more bit. Each *owner*
task processes the buckets of one key range, resolves hash collisions by comparing bytes and
chaining, and writes the *entries*. Splitting cannot separate duplicates of one text, so a bucket
that stays over capacity gets overflow pages on other owners, and only each page's first record is
compared again.

Everything runs in the JVM, including bucket splitting, and the texts are shuffled once.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc_nulls_last,
    expr,
    inline,
    length,
    pmod,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tokenloom.llm.frames import text_or_empty
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import (
    materialize_with_metrics,
    create_scratch_path,
    get_num_partitions,
)
from tokenloom.settings import require_at_least

# A directory of this depth is small enough to broadcast and has enough buckets for 128 TiB of text.
MAX_DEPTH = 21
BUCKET_BYTES = 128 * 2**20

_ROW_BYTES = 64
_SLOT_BYTES = 24
# Directory depth beyond what uniformly distributed keys need, used to isolate hot keys.
_EXTRA_DEPTH = 4


def mark_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps exactly
    one row with the largest ``doc_id``, even if that row is repeated. Null ids rank lowest. Texts
    are never truncated. Other columns are ignored, and empty input produces empty output.
    ``options`` are passed to ``build_index``.
    """
    index = build_index(documents.select("doc_id", "text"), **options)
    marked_df = index.settle(index.entries)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all columns unchanged."""
    index = build_index(documents, **options)
    deduped_df = index.settle(index.entries.filter("kept")).filter("kept")
    return deduped_df.select("record.*").toDF(*documents.columns)


@dataclass(frozen=True)
class HashIndex:
    """The persisted tables of a hash index.

    ``entries`` has one row per document, with the deduplication result within its page. ``record``
    is populated only for the rows that a page keeps, and its ``text_field`` field holds the text.
    """

    directory: DataFrame
    entries: DataFrame
    text_field: str
    has_overflow: bool

    def settle(self, entries_df: DataFrame) -> DataFrame:
        """Merge the deduplication results of overflow pages across all pages of each bucket."""
        if not self.has_overflow:
            return entries_df
        groups_df = (
            self.entries.filter("overflows AND kept")
            .groupBy("key", _text_bytes(self.text_field))
            .agg(
                expr("max(struct(keep_id, owner)) AS best"),
                expr("sum(group_size) AS total"),
                # The list is bounded: at most one element per owner.
                expr("collect_list(struct(owner, chain_pos)) AS places"),
            )
        )
        positions_df = groups_df.select("key", "best", "total", inline("places"))
        dedup_cols = {
            "keep_id": col("best.keep_id"),
            "group_size": col("total"),
            "kept": expr("kept AND owner = best.owner"),
        }
        joined_df = entries_df.filter("overflows").join(
            positions_df, ["owner", "key", "chain_pos"]
        )
        resolved_df = joined_df.withColumns(dedup_cols).select(entries_df.columns)
        return entries_df.filter("NOT overflows").union(resolved_df)


def build_index(
    documents: DataFrame,
    location: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 64,
    max_depth: int = MAX_DEPTH,
) -> HashIndex:
    """Write the index of ``documents`` to the new folder ``location``, or to scratch space.

    A bucket holds at most ``bucket_bytes``, and less if there would be fewer buckets than tasks.
    The directory grows to at most ``2 ** max_depth`` slots. Fewer ``key_bits`` lengthen the
    collision chains, and a lower depth makes more buckets overflow; neither changes the results.
    """
    require_at_least(1, bucket_bytes=bucket_bytes, key_bits=key_bits)
    if not 1 <= max_depth <= 31:
        raise ValueError("max_depth must lie between 1 and 31")
    spark = documents.sparkSession
    location = location or create_scratch_path(spark, "hash-index")
    fields = [f"c{i}" for i in range(len(documents.columns))]
    column_to_field = dict(zip(documents.columns, fields))
    content = _text_bytes(column_to_field["text"])
    keyed_df = (
        documents.toDF(*fields)
        .select(
            col(column_to_field["doc_id"]).alias("doc_id"),
            struct(*fields).alias("record"),
        )
        .withColumn("key", xxhash64(content).bitwiseAND(-1 << max(64 - key_bits, 0)))
    )

    load = F.sum(length(content).cast("long") + _ROW_BYTES).alias("load")
    cells_df = keyed_df.groupBy(expr(_key_prefix_expr(max_depth)).alias("cell")).agg(
        load
    )
    histogram_df, (total_bytes,) = materialize_with_metrics(
        cells_df, "key-census", "nvl(sum(load), 1)"
    )
    num_partitions = max(
        get_num_partitions(spark), math.ceil(total_bytes / bucket_bytes)
    )
    depth_limit = min(max_depth, (2 * num_partitions).bit_length() + _EXTRA_DEPTH)
    loads_df = histogram_df.withColumn(
        "cell", shiftright("cell", max_depth - depth_limit)
    )
    buckets_df, (global_depth, max_pages) = materialize_with_metrics(
        split_buckets(
            loads_df, depth_limit, capacity=math.ceil(total_bytes / num_partitions / 2)
        ),
        "buckets",
        "nvl(max(depth), 1)",
        "nvl(max(pages), 1)",
    )
    directory_df = _store(
        _slots(buckets_df, global_depth, num_partitions), f"{location}/directory"
    )

    slot_lookup = Lookup.sized(directory_df, "slot", 2**global_depth, _SLOT_BYTES)
    page = pmod(xxhash64("doc_id", spark_partition_id()), col("pages"))
    routed_df = slot_lookup.join(
        keyed_df, _key_prefix_expr(global_depth), ["doc_id"]
    ).select(
        ((col("home") + page) % num_partitions).cast("int").alias("owner"),
        expr("pages > 1 AS overflows"),
        *keyed_df.columns,
    )
    partitioned_df = routed_df.repartitionById(num_partitions, "owner")
    entries_df = _store(
        _build_bucket_entries(partitioned_df, content), f"{location}/entries"
    )
    return HashIndex(directory_df, entries_df, column_to_field["text"], max_pages > 1)


def split_buckets(loads_df: DataFrame, max_depth: int, capacity: int) -> DataFrame:
    """Compute each bucket's ``depth``, ``prefix`` and ``pages`` from ``(cell, load)`` rows.

    A cell is a key prefix of ``max_depth`` bits and cannot be split further. The index starts with
    two buckets. A prefix exceeds capacity only if all its ancestors do, so all splits are computed
    in one pass: the buckets are the children of oversized prefixes that fit or are at maximum depth.
    """
    prefix_expr = f"shiftright(cell, {max_depth} - depth)"
    upper_load_expr = f"sum(load * bit_get(cell, {max_depth - 1} - depth))"
    children_expr = """inline(array(
        struct(2 * prefix AS prefix, load - upper AS load),
        struct(2 * prefix + 1 AS prefix, upper AS load)))"""
    return (
        loads_df.selectExpr("*", f"explode(sequence(0, {max_depth - 1})) AS depth")
        .groupBy("depth", expr(prefix_expr).alias("prefix"))
        .agg(expr(upper_load_expr).alias("upper"), F.sum("load").alias("load"))
        .filter(f"depth = 0 OR load > {capacity}")
        .selectExpr("depth + 1 AS depth", children_expr)
        .filter(f"depth = {max_depth} OR load <= {capacity}")
        .selectExpr(
            "depth", "prefix", f"int(greatest(ceil(load / {capacity}), 1)) AS pages"
        )
    )


def _slots(buckets_df: DataFrame, global_depth: int, num_partitions: int) -> DataFrame:
    """Build the directory, mapping each key prefix to its bucket's first owner and page count."""
    first_slot = f"shiftleft(prefix, {global_depth} - depth)"
    return buckets_df.selectExpr(
        f"explode(sequence({first_slot}, shiftleft(prefix + 1, {global_depth} - depth) - 1)) AS slot",
        "depth AS local_depth",
        f"shiftright({first_slot} * {num_partitions}, {global_depth}) AS home",
        "pages",
    )


def _build_bucket_entries(partitioned_df: DataFrame, content: Column) -> DataFrame:
    """Mark duplicates within each partition. All windows share one sort by key, bytes and id."""
    group_window = Window.partitionBy("owner", "key", "content").orderBy(
        desc_nulls_last("doc_id")
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_window = Window.partitionBy("owner", "key").orderBy("content")
    dedup_cols = {
        "keep_id": F.max("doc_id").over(full_group_window),
        "group_size": count("*").over(full_group_window),
        "kept": row_number().over(group_window) == 1,
    }
    return (
        partitioned_df.withColumn("content", content)
        .withColumns(dedup_cols)
        .withColumn("chain_pos", dense_rank().over(chain_window))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("record", when(col("kept"), col("record")))
        .drop("content")
    )


def _text_bytes(text_field: str) -> Column:
    return text_or_empty(f"record.{text_field}").cast("binary")


def _key_prefix_expr(bits: int) -> str:
    return f"shiftrightunsigned(key, {64 - bits})"


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
