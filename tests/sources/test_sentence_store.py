"""Tests for merging late-arriving lines into the sentence store: correctness and read volume."""

import random

import pytest

from tests import small
from tests.support import assert_rows_equal, create_df, rows, track_rows_read
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING
from tokenloom.operators.sentences import split_sentences
from tokenloom.sources.commits import resolve_current_path
from tokenloom.sources.keyed_table import BUCKET_ROWS_CONF_KEY, KeyedTable
from tokenloom.sources.sentence_store import SentenceStore


def assert_store_matches_lines(spark, store, lines):
    assert_rows_equal(
        store.read(), rows(split_sentences(create_df(spark, lines, small.LINES_SCHEMA)))
    )


def test_out_of_order_merges_match_full_recompute(spark, configure, tmp_path):
    configure(BUCKET_ROWS_CONF_KEY, 200)
    store = SentenceStore(spark, tmp_path)
    lines = small.random_lines(seed=5, files=40)
    unpunctuated_lines = [line for line in lines if not set(line[2] or "") & set(".?!")]
    late_lines = random.Random(1).sample(unpunctuated_lines, 40)
    other_lines = [line for line in lines if line not in late_lines]
    merged_lines = []
    for batch in (
        other_lines[:600],
        late_lines,
        [],
        other_lines[550:-30],
        other_lines[-30:],
    ):
        if len(batch) == 30:
            configure(BROADCAST_LIMIT_SETTING, 0)
        store.merge(create_df(spark, batch, small.LINES_SCHEMA))
        merged_lines += batch
        assert_store_matches_lines(spark, store, merged_lines)


def test_line_without_terminator_rewrites_only_its_sentence(spark, tmp_path):
    store = SentenceStore(spark, tmp_path)
    lines = [(1, 1024 * i, f"{i}. x") for i in range(50)]
    store.merge(create_df(spark, lines, small.LINES_SCHEMA))
    store.merge(create_df(spark, [(1, 10_241, "late")], small.LINES_SCHEMA))
    written_df = spark.read.parquet(resolve_current_path(spark, tmp_path))
    assert_rows_equal(written_df.select("sent_idx", "sentence"), [(11, "x late 11")])
    assert_store_matches_lines(spark, store, [*lines, (1, 10_241, "late")])


@pytest.mark.parametrize("stop_before", ["n_marks", "sentence"])
def test_interrupted_merge_completes_on_retry(
    spark, tmp_path, monkeypatch, stop_before
):
    initial_lines = [(1, 0, "a. b"), (1, 600, "c. d"), (1, 2000, "e")]
    late_lines = [(1, 601, ".."), (2, 0, "f")]
    store = SentenceStore(spark, tmp_path)
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, changes, *args, **kwargs):
        if stop_before in changes.columns:
            raise InterruptedError
        original_upsert(table, changes, *args, **kwargs)

    store.merge(create_df(spark, initial_lines, small.LINES_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        store.merge(create_df(spark, late_lines, small.LINES_SCHEMA))
    assert_store_matches_lines(spark, store, initial_lines)
    store.merge(create_df(spark, late_lines, small.LINES_SCHEMA))
    assert_store_matches_lines(spark, store, initial_lines + late_lines)


def test_rows_read_for_late_lines_do_not_scale_with_corpus_size(
    spark, configure, tmp_path
):
    configure(BUCKET_ROWS_CONF_KEY, 1000)
    rows_read = []
    for n_files in (2_000, 32_000):
        store = SentenceStore(spark, f"{tmp_path}/{n_files}")
        columns = (
            "id div 2 AS file_id",
            "id % 2 * 2 AS line_no",
            "'one. two' AS line_text",
        )
        store.merge(spark.range(2 * n_files).selectExpr(*columns))
        with track_rows_read(spark) as get_rows_read:
            store.merge(
                create_df(
                    spark,
                    [(0, 1, "lowest."), (n_files - 1, 1, "highest.")],
                    small.LINES_SCHEMA,
                )
            )
            rows_read.append(get_rows_read())
        assert store.read().count() == 3 * n_files + 2
    assert 0 < rows_read[1] < 2.2 * rows_read[0] and rows_read[1] < 32_000
