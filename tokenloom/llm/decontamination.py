"""Benchmark contamination detection using Wu-Manber multi-pattern search.

The benchmark is compiled into shift tables and broadcast, so the documents are read once and never
shuffled. A benchmark too large for one broadcast is searched in parts, one pass per part. Earlier
passes materialize only their hits, keyed by text digest; the final pass merges them with its own.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tokenloom.llm.frames import (
    temp_column_name,
    text_or_empty,
    text_udf,
    with_struct_fields,
)
from tokenloom.llm.kernels.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tokenloom.llm.kernels.words import Words, byte_class
from tokenloom.llm.kernels.wu_manber import WindowMatcher
from tokenloom.operators.lookup import Lookup, broadcast_limit
from tokenloom.runtime import materialize, materialize_with_metrics, union_all
from tokenloom.settings import require_at_least

WINDOW_WORDS = 13
MIN_HIT_RATIO = 0.05

# Approximate size of a benchmark part's compiled tables relative to its text.
_TABLE_EXPANSION_FACTOR = 16
_MIN_PART_BYTES = 2**20
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPANS_TYPE = (
    "array<struct<first_word:long,end_word:long,first_byte:long,end_byte:long>>"
)
_HITS_TYPE = (
    f"struct<n_words:long,n_hit:long,hit_spans:{_SPANS_TYPE},item_ids:array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_ratio: float = MIN_HIT_RATIO,
    part_bytes: int | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window`` consecutive words of a benchmark item ``(item_id, text)``, or all words of a
    shorter item. Every word inside a window match counts as a hit. ``hit_spans`` holds the merged
    half-open ranges of overlapping matches, and ``item_ids`` the distinct ids of the matched items,
    sorted as strings. A document is contaminated if it has a hit and ``n_hit / n_words`` is at
    least ``min_hit_ratio``. ``part_bytes`` is the amount of benchmark text searched per pass, and
    defaults to what the broadcast limit allows.

    Null and empty texts have no words and never match. Items with a null id produce hits but are
    omitted from ``item_ids``. Duplicate documents each get a result; duplicate items count once.
    An empty benchmark produces no hits. Texts and items are never truncated. Input columns with
    the same names as the output columns are replaced.
    """
    hits_col = temp_column_name()
    hits_df = _with_benchmark_hits(documents, benchmark, hits_col, window, part_bytes)
    result = col(hits_col).withField(
        "contaminated", _is_contaminated(col(hits_col), min_hit_ratio)
    )
    return with_struct_fields(hits_df, result).drop(hits_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_ratio: float = MIN_HIT_RATIO,
    part_bytes: int | None = None,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    hits_col = temp_column_name()
    hits_df = _with_benchmark_hits(documents, benchmark, hits_col, window, part_bytes)
    return hits_df.filter(~_is_contaminated(col(hits_col), min_hit_ratio)).drop(
        hits_col
    )


def _is_contaminated(hits: Column, min_hit_ratio: float) -> Column:
    ratio = Fraction(min_hit_ratio).limit_denominator(10**6)
    meets_threshold = (
        hits["n_hit"] * ratio.denominator >= hits["n_words"] * ratio.numerator
    )
    return (hits["n_hit"] > 0) & meets_threshold


def _with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window: int,
    part_bytes: int | None,
) -> DataFrame:
    """Add a ``_HITS_TYPE`` column named ``hits_col`` with the hits from all benchmark parts."""
    if part_bytes is None:
        part_bytes = max(
            broadcast_limit(documents.sparkSession) // _TABLE_EXPANSION_FACTOR,
            _MIN_PART_BYTES,
        )
    require_at_least(1, window=window, part_bytes=part_bytes)
    item_id = col("item_id").cast("string")
    items_df = benchmark.select(
        item_id, text_or_empty().cast("binary").alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        expr("sum(length(text) + coalesce(length(item_id), 0) + 8L)")
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    part_id = pmod(xxhash64("item_id", "text"), lit(num_parts))
    *prior_parts, last_part = (items_df.filter(part_id == i) for i in range(num_parts))
    if not prior_parts:
        return documents.withColumn(
            hits_col, _add_hits(_null_hits(), _broadcast_matcher(last_part, window))
        )
    hits_lookup = _build_hits_lookup(
        [_materialize_hits(documents, part, window) for part in prior_parts]
    )
    partition_id = spark_partition_id().alias("origin")
    keyed_df = documents.select(struct("*").alias("row"), _text_key(), partition_id)
    joined_df = hits_lookup.join(keyed_df, "text_key", ["origin"])
    prior_hits_df = joined_df.select(
        "row.*", struct("hit_spans", "item_ids").alias(hits_col)
    )
    return prior_hits_df.withColumn(
        hits_col, _add_hits(col(hits_col), _broadcast_matcher(last_part, window))
    )


def _null_hits() -> Column:
    return lit(None).cast(_HITS_TYPE)


def _text_key() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("text_key")


def _broadcast_matcher(items_df: DataFrame, window: int) -> Broadcast:
    item_ids, item_texts = (
        column.combine_chunks() for column in items_df.toArrow().columns
    )
    compiled = WindowMatcher(Words.split(item_texts, _WORD_BYTES), window), item_ids
    return items_df.sparkSession.sparkContext.broadcast(compiled)


def _materialize_hits(
    documents: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Materialize ``(text_key, hit_spans, item_ids)`` for the texts that match ``items_df``."""
    shared = _broadcast_matcher(items_df, window)
    try:
        hits_df = documents.select(
            _text_key(), _add_hits(_null_hits(), shared).alias("hits")
        )
        matched_df = hits_df.filter("hits.n_hit > 0").select(
            "text_key", "hits.hit_spans", "hits.item_ids"
        )
        return materialize(matched_df.distinct(), "benchmark-hits")
    finally:
        shared.destroy()


def _build_hits_lookup(hits_dfs: list[DataFrame]) -> Lookup:
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    merged_df = union_all(hits_dfs).groupBy("text_key").agg(*agg_exprs)
    entry_bytes = (
        "int(nvl(avg(octet_length(to_json(struct(text_key, hit_spans, item_ids)))), 0))"
    )
    lookup_df, size_metrics = materialize_with_metrics(
        merged_df, "benchmark-hits", "count(*)", entry_bytes
    )
    return Lookup.sized(lookup_df, "text_key", *size_metrics)


def _add_hits(prior_hits: Column, shared: Broadcast) -> Column:
    def search_windows(texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        matcher, item_ids = shared.value
        words = Words.split(texts, _WORD_BYTES)
        matches, pairs = matcher.search(words)
        spans, span_offsets = flatten_lists(prior_spans)
        prior_matches = np.column_stack(
            [spans.field("first_word"), spans.field("end_word")]
        )
        prior_matches += words.offsets[offsets_to_parent_indices(span_offsets), None]
        n_hit, merged_spans = _merge_spans(
            np.concatenate([prior_matches, matches]), words
        )
        pair_offsets = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
        matched_ids = list_array(item_ids.take(pairs[:, 1]), pair_offsets)
        return pa.StructArray.from_arrays(
            [words.counts, n_hit, merged_spans, matched_ids],
            ["n_words", "n_hit", "hit_spans", "item_ids"],
        )

    def merge_item_ids(hits: Column) -> Column:
        item_ids = array_union(
            hits["item_ids"], coalesce(prior_hits["item_ids"], array())
        )
        return hits.withField("item_ids", sort_array(array_compact(item_ids)))

    updated_hits = text_udf(search_windows, _HITS_TYPE)(
        text_or_empty(), prior_hits["hit_spans"]
    )
    return transform(array(updated_hits), merge_item_ids)[0]


def _merge_spans(matches: np.ndarray, words: Words) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping ``matches`` and return each text's hit count and ``_SPANS_TYPE`` spans."""
    starts, ends = matches[np.argsort(matches[:, 0])].T
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = starts >= np.append(0, running_max_end)[:-1]
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    text_indices = words.text_of(starts)
    fields = {
        "first_word": starts - words.offsets[text_indices],
        "end_word": ends - words.offsets[text_indices],
        "first_byte": words.starts[starts] - words.text_offsets[text_indices],
        "end_byte": words.ends[ends - 1] - words.text_offsets[text_indices],
    }
    offsets = np.searchsorted(starts, words.offsets)
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return np.diff(lengths_to_offsets(ends - starts)[offsets]), list_array(
        spans, offsets
    )
