"""Measure filter overlap and attribute removed rows to each filter, for every filter order.

Filters are modelled as players in a cooperative game, where a coalition's value is the number of
rows that fail at least one of its filters. The table is aggregated to one count per combination of
failures, which determines all coalition values. The number of rows a filter removes at a given step
is the difference between two coalition values. Its Shapley value is computed from the potential of
Hart and Mas-Colell (1989),

    P(empty) = 0,    P(S) = (value(S) + the sum of P(S without i) over all i in S) / size(S),

as the potential of all filters minus the potential without it. No order is executed on the data.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    position,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tokenloom.llm.frames import text_or_empty
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import materialize

# The output has one row per step of every filter order: 35,280 rows per group at this limit.
MAX_FILTERS = 7

_STEP_COLUMNS = ["part", "filter_order", "step"]
_COUNT_COLUMNS = ["kept", "removed", "redundant", "unique_fails"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the filters in ``evaluate_document_filters``.

    Attributes:
        min_words: texts with fewer words fail ``too_short``.
        min_distinct_percent: texts with a lower percentage of distinct words fail ``repetitive``.
        max_capital_percent: texts with a higher percentage of A-Z code points fail ``shouting``.
        symbols: texts containing any of these characters fail ``has_symbols``.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "#$%&*|"


DEFAULT_RULES = QualityRules()
DOCUMENT_FILTERS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")


def evaluate_document_filters(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, and a failure flag for each of ``DOCUMENT_FILTERS``.

    Words are split on ASCII whitespace and compared without normalization. ``is_copy`` is true if a
    row with a smaller id has the same text SHA-256, even if that row fails other filters. Texts are
    read once, regardless of length, and only their digests are shuffled.

    Null text is treated as empty. Rows with the same id are not duplicates of each other, and rows
    with a null id are excluded from duplicate detection. Other columns are ignored, and empty input
    produces empty output.
    """
    if conflicts := {"doc_id", "text", *DOCUMENT_FILTERS}.intersection(keep):
        raise ValueError(f"cannot keep columns named {', '.join(sorted(conflicts))}")
    text, words = col("text"), col("words")
    selected_df = documents.select(
        "doc_id", struct(*keep, lit(0)).alias("own"), text_or_empty()
    )
    tokenized_df = selected_df.toDF("doc_id", "own", "text").withColumn(
        "words", _split_words(text)
    )
    n_words = size(words).cast("long")
    n_chars = length(text).cast("long")
    n_distinct = size(array_distinct(words)).cast("long")
    n_capitals = n_chars - length(regexp_replace(text, "[A-Z]+", ""))
    failures = [
        n_words < rules.min_words,
        100 * n_distinct < rules.min_distinct_percent * n_words,
        100 * n_capitals > rules.max_capital_percent * n_chars,
        reduce(operator.or_, map(text.contains, rules.symbols), lit(False)),
    ]
    flag_cols = [
        failure.alias(name) for failure, name in zip(failures, DOCUMENT_FILTERS)
    ]
    digest = unhex(sha2(text, 256)).alias("digest")
    flagged_df = materialize(
        tokenized_df.select("doc_id", "own", digest, *flag_cols), "failures"
    )

    id_bounds = expr("min(doc_id) AS first"), expr("max(doc_id) AS last")
    id_ranges_df = flagged_df.groupBy("digest").agg(*id_bounds)
    duplicate_lookup = Lookup.stored(
        id_ranges_df.filter("first < last").drop("last"), "digest", value_bytes=64
    )
    return duplicate_lookup.join(flagged_df, "digest", ["doc_id"]).select(
        "doc_id",
        *(col("own")[name].alias(name) for name in keep),
        *DOCUMENT_FILTERS[:-1],
        expr("(doc_id > first) IS TRUE AS is_copy"),
    )


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter statistics with one row per ``part`` group, filter order and step.

    Args:
        df: the DataFrame to audit.
        failures: maps each single-character filter name to its failure condition.
        part: grouping expression. Defaults to a single group keyed by the empty string.
        losses: maps output column names to conditions; each counts the matching removed rows.

    ``filter_order`` concatenates the filter names in order, and ``step`` is 1-based. The counts are
    ``kept`` (remaining after the step), ``removed`` (dropped by the step), ``redundant`` (failing
    its filter but already removed), ``unique_fails`` (failing only its filter), the ``losses``, and
    ``shapley``: the rows the filter removes, summed over all orders, which equals its Shapley value
    times the number of orders.

    Null conditions are treated as false. Duplicate rows are each counted, and empty input has no
    groups. Each task shuffles one row per group and combination of failures, which avoids skew.
    """
    filter_names, losses = "".join(failures), dict(losses or {})
    if not 0 < len(failures) <= MAX_FILTERS or {len(name) for name in failures} != {1}:
        raise ValueError(
            f"give 1 to {MAX_FILTERS} filters, each named by one character"
        )
    if conflicts := losses.keys() & {*_STEP_COLUMNS, *_COUNT_COLUMNS, "shapley"}:
        raise ValueError(f"a loss cannot be named {', '.join(sorted(conflicts))}")
    coalitions_df = _compute_coalition_values(
        df, list(failures.values()), lit("") if part is None else part, losses
    )
    coalitions_df = coalitions_df.withColumn(
        "potential", _scaled_potentials(len(filter_names))
    )
    full_mask = 2 ** len(filter_names) - 1

    def marginal_expr(metric_idx: int) -> str:
        return f"worth[{metric_idx}][before + player] - worth[{metric_idx}][before]"

    return _explode_filter_steps(coalitions_df, filter_names).select(
        *_STEP_COLUMNS,
        expr("n_rows - worth[0][before + player] AS kept"),
        expr(f"{marginal_expr(0)} AS removed"),
        expr(f"worth[0][player] - ({marginal_expr(0)}) AS redundant"),
        expr(f"worth[0][{full_mask}] - worth[0][{full_mask} - player] AS unique_fails"),
        *(
            expr(marginal_expr(metric_idx)).alias(name)
            for metric_idx, name in enumerate(losses, 1)
        ),
        expr(
            f"potential[{full_mask}] - {len(filter_names)} * potential[{full_mask} - player] AS shapley"
        ),
    )


def _compute_coalition_values(
    df: DataFrame,
    failures: Sequence[Column],
    part: Column,
    losses: Mapping[str, Column],
) -> DataFrame:
    """Return ``(part, n_rows, worth)``, with each coalition encoded as a bitmask of its filters.

    ``worth[0][coalition]`` counts the rows it removes; the remaining arrays count its ``losses``.
    """
    failure_mask = sum(
        when(failure, 2**bit).otherwise(0) for bit, failure in enumerate(failures)
    )
    is_counted = array(lit(True), *losses.values()).alias("is_counted")
    counts = [
        count_if(col("is_counted")[metric_idx]) for metric_idx in range(len(losses) + 1)
    ]
    groups_df = (
        df.select(part.alias("part"), failure_mask.alias("failed"), is_counted)
        .groupBy("part", "failed")
        .agg(array(*counts).alias("counts"))
        .groupBy("part")
        .agg(
            expr("sum(counts[0]) AS n_rows"),
            expr("collect_list((failed, counts)) AS cells"),
        )
    )
    values_expr = f"""transform(sequence(0, {len(losses)}), measure ->
        transform(sequence(0, {2 ** len(failures) - 1}), coalition ->
            aggregate(filter(cells, cell -> (cell.failed & coalition) != 0), 0L,
                      (total, cell) -> total + cell.counts[measure])))"""
    return groups_df.selectExpr("part", "n_rows", f"{values_expr} AS worth")


def _scaled_potentials(num_filters: int) -> Column:
    """Compute each coalition's potential, scaled by the factorial of its size to stay an integer.

    Removing a filter lowers the bitmask, so each potential depends only on earlier ones.
    """
    bits = ", ".join(str(2**bit) for bit in range(num_filters))
    return expr(
        f"""aggregate(sequence(1, {2**num_filters - 1}), array(0L), (known, coalition) ->
        array_append(known, aggregate(
            filter(array({bits}), member -> (coalition & member) != 0),
            factorial(bit_count(coalition) - 1) * worth[0][coalition],
            (total, member) -> total + known[coalition - member])))"""
    )


def _explode_filter_steps(coalitions_df: DataFrame, filter_names: str) -> DataFrame:
    """Explode to one row per order and step, with filter bit ``player`` and prior mask ``before``."""
    concatenated_orders = lit("".join(map("".join, permutations(filter_names))))
    orders = regexp_extract_all(
        concatenated_orders, lit(f"(?s).{{{len(filter_names)}}}"), 0
    )
    filter_bits = transform(
        split("filter_order", ""),
        lambda name: F.pow(2, position(name, lit(filter_names)) - 1),
    )
    return (
        coalitions_df.withColumn("filter_order", explode(orders))
        .withColumn("players", filter_bits.cast("array<int>"))
        .selectExpr("*", "posexplode(players) AS (done, player)")
        .selectExpr(
            "*",
            "done + 1 AS step",
            "aggregate(slice(players, 1, done), 0, (others, one) -> others + one) AS before",
        )
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
