"""Test Wu-Manber decontamination against a brute-force sliding-window search."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df, rows
from tokenloom.llm.decontamination import drop_contaminated, find_contamination
from tokenloom.llm.kernels.words import Words, byte_class
from tokenloom.llm.kernels.wu_manber import WindowMatcher
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING

PASSAGE = random_words(50, 30)
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, ", ".join(PASSAGE[5:20]).upper()),
    (3, "the same"),
    (4, "Ünïcödé"),
    (5, "ünïcödé"),
    (None, "without an id"),
    (6, None),
    (7, "?!"),
    (8, "x" * 5_000),
]
DOCUMENT_ROWS = [
    *EDGE_CASE_ROWS,
    (1, " ".join([*random_words(2, 247), *PASSAGE[:13]])),
    (2, " ".join([*random_words(2, 248), *PASSAGE[:13]])),
    (3, " ".join(PASSAGE[:12])),
    (4, " ".join(PASSAGE[12:24])),
    (5, "\n".join([*PASSAGE, "gap", *PASSAGE[17:]])),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id long, text string")


def split_words(content):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
    )


def reference_search(content, items, window=13):
    words = split_words(content)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), window)
        windows = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) - width + 1):
            if width and tuple(words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return words, hit_positions, matched_ids


@pytest.mark.parametrize(
    ("part_bytes", "limit"), [(None, 2**28), (2_000, 2**28), (4_000, 0)]
)
def test_hits_match_brute_force_with_single_or_multiple_parts(
    spark, configure, scratch_dir, part_bytes, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    expected = []
    for doc_id, content in DOCUMENT_ROWS:
        words, hits, matched_ids = reference_search(content, BENCHMARK_ITEMS)
        is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(map(str, matched_ids - {None})),
                is_contaminated,
            )
        )
    df = with_conflicting_columns(
        create_documents_df(spark, DOCUMENT_ROWS), "n_hit", "item_id"
    )
    result = find_contamination(df, create_benchmark_df(spark), part_bytes=part_bytes)
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )
    scratch_columns = [
        pq.read_schema(path).names for path in scratch_dir.rglob("*.parquet")
    ]
    assert bool(scratch_columns) == bool(part_bytes) and not any(
        {"text", "row"} & {*names} for names in scratch_columns
    )


SMALL_VOCAB_TEXTS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=40).map(" ".join), max_size=20
)


@settings(deadline=None)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS, st.integers(1, 9))
def test_matcher_finds_all_occurrences(texts, items, window):
    letters = byte_class(rb"[a-z]")
    words = Words.split(pa.array(texts, pa.string()), letters)
    matcher = WindowMatcher(Words.split(pa.array(items, pa.string()), letters), window)
    occurrences, pairs = matcher.search(words)
    expected = [
        reference_search(content, list(enumerate(items)), window) for content in texts
    ]
    assert {pos for start, end in occurrences for pos in range(start, end)} == {
        offset + pos
        for offset, (_, hits, _) in zip(words.offsets, expected)
        for pos in hits
    }
    assert set(map(tuple, pairs)) == {
        (doc_idx, item_id)
        for doc_idx, (_, _, matched_ids) in enumerate(expected)
        for item_id in matched_ids
    }


def test_reports_hit_spans_without_shuffle(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "É: The  same!")]), create_benchmark_df(spark)
    )
    span = {"first_word": 1, "end_word": 3, "first_byte": 4, "end_byte": 13}
    assert rows(result.select("hit_spans")) == [([span],)]
    assert "Exchange" not in get_executed_plan(result)


def test_preserves_uncontaminated_rows(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, DOCUMENT_ROWS[-5:]), "contaminated"
    )
    expected = [(*row, "extra", "extra") for row in DOCUMENT_ROWS[-4:-1]]
    assert_rows_equal(drop_contaminated(df, create_benchmark_df(spark)), expected)


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, DOCUMENT_ROWS), create_benchmark_df(spark, [])
    ).count() == len(DOCUMENT_ROWS)
