"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest

from tests.support import get_executed_plan
from tokenloom.operators import sentences, windows
from tokenloom.operators.batching import batch_by_example_id
from tokenloom.operators.blocks import (
    DEFAULT_SPAN_THRESHOLD_BYTES,
    SPAN_THRESHOLD_SETTING,
)
from tokenloom.queries import corpus, evaluation, examples, features, history, text
from tokenloom.sources.tables import read_table


def test_document_splitting_and_sliding_windows_do_not_shuffle(spark, data_dir):
    sentences_df = sentences.split_documents(read_table(spark, data_dir, "documents"))
    windows_df = windows.sliding_windows(
        read_table(spark, data_dir, "token_sequences"), ["seq_id"]
    )
    assert "Exchange" not in get_executed_plan(sentences_df) + get_executed_plan(
        windows_df
    )


def test_filter_pushdown_does_not_duplicate_tokenizer_udf(spark, data_dir):
    plan = get_executed_plan(
        text.next_token_pairs(spark, data_dir).filter("target = 11")
    )
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query", [text.sentence_split, text.word_split, corpus.label_collisions]
)
@pytest.mark.parametrize("span_threshold", [0, DEFAULT_SPAN_THRESHOLD_BYTES])
def test_corpus_is_scanned_and_shuffled_once(
    spark, configure, data_dir, query, span_threshold
):
    configure(SPAN_THRESHOLD_SETTING, span_threshold)
    [columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(query(spark, data_dir))
    )
    assert re.sub(r"#\d+L?", "", columns) == "file_id,line_no,line_text"


@pytest.mark.parametrize("query", [text.sentence_split, text.tokenize_words])
def test_sentence_assembly_uses_single_carryover_join(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("Join") == 1 and "Union" not in plan


def test_frequent_contexts_total_reuses_sketch_exchange(spark, data_dir):
    assert "ReusedExchange [task#" in get_executed_plan(
        corpus.approx_frequent_contexts(spark, data_dir)
    )


def test_slot_joins_share_one_broadcast_and_avoid_python_udfs(spark, data_dir):
    plan = get_executed_plan(features.training_features(spark, data_dir))
    assert (
        plan.count("BroadcastHashJoin") == 5 and plan.count("+- BroadcastExchange") == 1
    )
    assert "Python" not in plan


def test_label_filter_is_pushed_down_to_scan(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(evaluation.evaluate_model(spark, data_dir))
    assert "LessThan(label,10000)" in plan and "exported_at" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_example_scan_does_not_shuffle_features(spark, data_dir):
    plan = get_executed_plan(examples.example_scan(spark, data_dir))
    assert "features" not in plan[: plan.rindex("Exchange")]


@pytest.mark.parametrize(
    "query",
    [
        evaluation.score_examples,
        history.parameter_average,
        text.detokenize,
    ],
)
def test_deduplication_and_repartitioning_share_one_shuffle(spark, data_dir, query):
    assert (
        get_executed_plan(query(spark, data_dir)).count("Exchange hashpartitioning")
        == 1
    )


def test_batching_shuffles_features_once_without_materializing(
    spark, data_dir, scratch_dir
):
    plan = get_executed_plan(
        batch_by_example_id(read_table(spark, data_dir, "stored_examples"))
    )
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "features" in scans[0] and not any(
        "features" in columns for columns in scans[1:]
    )
    assert len(scans) <= 3 and plan[: plan.index("FileScan")].count("Exchange") == 1
    assert not list(scratch_dir.iterdir())
