"""Approximate statistics of an encoded corpus, based on sketches, histograms or samples."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tokenloom.functions.arrays import format_ids
from tokenloom.operators.token_runs import (
    WINDOW_KEYS,
    explode_run_windows,
    sentence_length,
)
from tokenloom.runtime import materialize
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat

# 2**15 HyperLogLog registers give a standard error of 0.6%.
HLL_PRECISION_BITS = 15
# Per-task sketches are first merged into this many groups, so no single task merges them all.
SKETCH_MERGERS = 512
# With this many counters per 1/support, a frequent-items sketch has an error below support/4.
COUNTERS_PER_SUPPORT = 20


def estimate_distinct_contexts(
    windows: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Estimate the number of distinct contexts and context-target pairs per context length."""
    hashes, summary_exprs = {}, []
    for length in range(1, fmt.window + 1):
        suffix_ids = ", ".join(
            f"context[{slot}]" for slot in range(fmt.window - length, fmt.window)
        )
        hashes[f"contexts{length}"] = expr(f"xxhash64({suffix_ids})")
        hashes[f"pairs{length}"] = expr(f"xxhash64({suffix_ids}, target)")
        summary_exprs.append(f"""struct(
            {length} AS context_length,
            coalesce(sum(n), 0) AS n_examples,
            hll_sketch_estimate(hll_union_agg(contexts{length})) AS approx_contexts,
            hll_sketch_estimate(hll_union_agg(pairs{length})) AS approx_pairs
        )""")
    sketches = (
        windows.withColumns({**hashes, "merger": spark_partition_id() % SKETCH_MERGERS})
        .groupBy("merger")
        .agg(
            expr("count(*) AS n"),
            *(hll_sketch_agg(name, HLL_PRECISION_BITS).alias(name) for name in hashes),
        )
    )
    totals = sketches.selectExpr(f"array({', '.join(summary_exprs)}) AS lengths")
    return totals.selectExpr("inline(lengths)")


def sentence_length_percentiles(
    runs: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(pct, n_sentences, approx_length)``, or no rows if the corpus has no sentences.

    Percentiles are computed from a histogram, which is smaller than per-task quantile sketches
    would be: ``k`` distinct lengths require at least ``k * k / 2`` tokens.
    """
    histogram = (
        runs.filter("ends_sentence")
        .groupBy(sentence_length().alias("length"))
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "sum(n) AS n_sentences",
            "sort_array(collect_list(struct(length, n))) AS bins",
        )
    )
    percentile_bin = """aggregate(
        slice(bins, 2, size(bins)),
        bins[0],
        (seen, bin) -> if(100 * seen.n < pct * n_sentences, (bin.length, seen.n + bin.n AS n), seen)
    )"""
    return (
        histogram.filter("n_sentences > 0")
        .withColumn("pct", explode(lit(list(percentiles))))
        .selectExpr("pct", "n_sentences", f"{percentile_bin}.length AS approx_length")
    )


def estimate_frequent_contexts(windows: DataFrame, support: float) -> DataFrame:
    """Return ``(context, approx_count, n_examples)`` for the frequent contexts (heavy hitters).

    Every context with a relative frequency of at least ``support`` is reported, and none below half
    of that. Each task sketches its own partition and the counts are summed by context, so the
    shuffle does not grow with the number of distinct contexts and no single task merges them all.
    """
    num_counters = math.ceil(COUNTERS_PER_SUPPORT / support)
    # Append each task's exact row count as an extra entry with a null context.
    entries_expr = f"""array_append(
        approx_top_k(context, {num_counters}, {num_counters}),
        named_struct('item', string(NULL), 'count', count(*))
    ) AS entries"""
    counts = (
        windows.select(
            format_ids("context").alias("context"), spark_partition_id().alias("task")
        )
        .groupBy("task")
        .agg(expr(entries_expr))
        .selectExpr("inline_outer(entries) AS (context, n)")
        .groupBy("context")
        .agg(expr("sum(n) AS approx_count"))
    )
    total = counts.filter("context IS NULL").select("approx_count").scalar()
    return counts.withColumn("n_examples", total).filter(
        f"context IS NOT NULL AND approx_count >= {0.75 * support}D * n_examples"
    )


def sample_windows(
    runs: DataFrame, size: int, seed: int, fmt: ExampleFormat = DEFAULT_FORMAT
) -> tuple[DataFrame, int]:
    """Return a uniform sample of about ``size`` windows and the exact total window count.

    Windows are selected by a hash of their key, so the sample does not depend on partitioning or
    task retries.
    """
    eligible_runs = materialize(
        runs.filter(f"size(lead) + size(tokens) > {fmt.window}"), "runs"
    )
    windows = explode_run_windows(eligible_runs, fmt)
    total = windows.count()
    hash_bucket = pmod(xxhash64(lit(seed), *WINDOW_KEYS), lit(max(total, 1)))
    return windows.filter(hash_bucket < size), total
