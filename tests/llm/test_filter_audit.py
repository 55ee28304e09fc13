"""Test the filter audit against applying every permutation of the filters row by row."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df, rows
from tokenloom.llm.filter_audit import (
    QualityRules,
    audit_filters,
    evaluate_document_filters,
)
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING

FILTER_RESULTS_SCHEMA = "part string, failed string, is_good boolean"


def reference_audit(data, names):
    """Yield the expected audit rows for ``data``, given as ``(part, failed filters, is_good)``."""
    for part in {row[0] for row in data}:
        part_rows, steps, total_removed = (
            [row for row in data if row[0] == part],
            [],
            Counter(),
        )
        for order in map("".join, permutations(names)):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[1]]
                remaining = [row for row in remaining if name not in row[1]]
                n_redundant = sum(name in row[1] for row in part_rows) - len(removed)
                n_unique = sum(row[1] == name for row in part_rows)
                n_good = sum(row[2] is True for row in removed)
                steps.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        n_good,
                    )
                )
                total_removed[name] += len(removed)
        yield from ((*row, total_removed[row[1][row[2] - 1]]) for row in steps)


@pytest.mark.parametrize("names", ["A", "'.é", "ABCDE"])
def test_audit_matches_reference_for_every_filter_order(spark, names):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["en", "en", "de", None]),
            "".join(name for name in names if rng.random() < 0.3),
            rng.choice([True, False, None]),
        )
        for _ in range(300)
    ]
    data += [("clean", "", True), *[("tied", names, False)] * 2]
    df = with_conflicting_columns(
        create_df(spark, data, FILTER_RESULTS_SCHEMA), "worth", "step", "kept", "player"
    )
    failures = {name: when(col("failed").contains(name), True) for name in names}
    audit_df = audit_filters(df, failures, col("part"), {"good.lost": col("is_good")})
    assert_rows_equal(audit_df, reference_audit(data, names))
    assert not any(
        node in get_executed_plan(audit_df) for node in ("Python", "Join", "Cartesian")
    )


def test_filter_threshold_boundaries(spark):
    words = random_words(3, 100)
    cases = {
        text(1, 200): "",
        text(2, 199) + " more": "A",
        "\t\x0b\r\n".join(words * 2): "",
        " ".join([*words * 2, words[0]]): "B",
        " ".join([*words[1:] * 2, words[1], words[1].title()]): "",
        "ABCÉ" + "é" * 96: "A",
        "ABC" + "🙂" * 96: "AC",
        "a|b": "AD",
        "a+b\\c": "A",
        "x " * 500_000 + "#": "BD",
    }
    result = evaluate_document_filters(
        create_documents_df(spark, list(enumerate(cases)))
    )
    expected_flags = ([name in failed for name in "ABCDE"] for failed in cases.values())
    assert_rows_equal(
        result, [(doc_id, *flags) for doc_id, flags in enumerate(expected_flags)]
    )
    lenient_rules = QualityRules(
        min_words=0, min_distinct_percent=0, max_capital_percent=100, symbols=""
    )
    lenient_result = evaluate_document_filters(
        create_documents_df(spark, list(enumerate(cases))), lenient_rules
    )
    assert not any(any(row[1:]) for row in rows(lenient_result))


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_flags_duplicate_only_if_smaller_id_has_same_text(
    spark, configure, can_broadcast
):
    if not can_broadcast:
        configure(BROADCAST_LIMIT_SETTING, 0)
    data = [
        *EDGE_CASE_ROWS,
        *((doc_id, "hot") for doc_id in range(100)),
        (200, "a text without an id"),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, data), "digest", "first", "words", "is_copy"
    )
    result = evaluate_document_filters(df, keep=["first"]).select(
        "doc_id", "first", "is_copy"
    )
    duplicate_ids = {9001, 2**62, *range(1, 100)}
    assert_rows_equal(
        result, [(doc_id, "extra", doc_id in duplicate_ids) for doc_id, _ in data]
    )


def test_empty_input_returns_empty_audit(spark):
    flags_df = evaluate_document_filters(create_documents_df(spark, []))
    assert audit_filters(flags_df, {"A": col("too_short")}).isEmpty()


@pytest.mark.parametrize("names", [[], ["AB"], "ABCDEFGH"])
def test_rejects_invalid_filters(spark, names):
    with pytest.raises(ValueError, match="one character"):
        audit_filters(spark.range(1), dict.fromkeys(names, lit(True)))
