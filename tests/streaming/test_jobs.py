"""Tests for streaming jobs with late and duplicate rows, per-batch restarts and batch replay."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

import numpy as np
import pytest
from tests import small
from tests.support import assert_rows_equal, create_df
from tokenloom.operators.batching import build_batch_manifest
from tokenloom.operators.lookup import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    BROADCAST_LIMIT_SETTING,
)
from tokenloom.sources.commits import CommitLog, resolve_current_path
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.sources.tables import SCHEMAS
from tokenloom.streaming import corpus, monitors, serving, training
from tokenloom.streaming.sinks import read_stream

BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)
FUTURE_TIMESTAMP = BASE_TIMESTAMP + timedelta(days=400)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a streaming job once per input batch.

    After the first batch, it simulates a crash between the sink commit and Spark's checkpoint
    commit, which forces that batch to be replayed on restart.
    """
    input_path = f"{tmp_path}/inbox"
    output_path = tmp_path / "output"

    def run_job(start_query, table_name, *batches):
        for batch_no, rows in enumerate(batches):
            create_df(spark, rows, SCHEMAS[table_name]).coalesce(2).write.mode(
                "append"
            ).parquet(input_path)
            stream_df = read_stream(spark, input_path, table_name)
            start_query(
                stream_df, location=str(output_path), available_now=True
            ).awaitTermination()
            if batch_no == 0:
                for commit_file in (output_path / "_stream" / "commits").iterdir():
                    commit_file.unlink()
        batch_ids = [
            c.info.get("batch_id") for c in CommitLog(spark, output_path).newest_first()
        ]
        assert batch_ids.count(0) == 1
        return str(output_path)

    return run_job


def test_late_line_does_not_rewrite_other_files_or_earlier_sentences(
    spark, deliver, tmp_path
):
    first_batch = [
        (1, 0, "a. b. c", BASE_TIMESTAMP),
        (1, 900, "d", BASE_TIMESTAMP),
        (1, 902, "f. g", BASE_TIMESTAMP),
        (2, 0, "x. y", BASE_TIMESTAMP),
    ]
    location = deliver(
        corpus.maintain_sentences,
        "corpus_lines",
        first_batch,
        [(1, 901, "e..", BASE_TIMESTAMP)],
    )
    written_df = spark.read.parquet(resolve_current_path(spark, location)).drop(
        "_version"
    )
    changed = [(1, 2, "c d e", True), (1, 4, "f", True), (1, 5, "g", False)]
    assert_rows_equal(
        written_df, [*((*row, False) for row in changed), (1, 3, None, None, True)]
    )
    unchanged = [
        (1, 0, "a", True),
        (1, 1, "b", True),
        (2, 0, "x", True),
        (2, 1, "y", False),
    ]
    assert_rows_equal(corpus.read_sentences(spark, location), changed + unchanged)
    assert not (tmp_path / "output" / "_stream" / "state").exists()


def test_stores_one_response_per_request(spark, deliver):
    model = small.model()
    model.state[:] = 0
    start_query = partial(
        serving.answer_prompts, model=model, embeddings=small.embeddings(spark)
    )
    valid = (1, "hi", 2, FUTURE_TIMESTAMP)
    null_prompt = (2, None, 1, BASE_TIMESTAMP)
    negative_count = (3, "hi", -1, BASE_TIMESTAMP)
    location = deliver(
        start_query, "prompts", [valid, valid, null_prompt], [negative_count, valid]
    )
    expected = [
        (1, FUTURE_TIMESTAMP, "ok", [0, 0], "hi ! !"),
        (2, BASE_TIMESTAMP, "no_prompt", None, None),
        (3, BASE_TIMESTAMP, "bad_count", None, None),
    ]
    assert_rows_equal(KeyedTable(spark, location).read(), expected)


def test_late_steps_update_per_minute_aggregates(spark, deliver):
    def make_step(step_no, attempt, n_examples, loss, finished_at):
        return 1, 0, step_no, attempt, 0, 0, 0.01, n_examples, loss, 5, finished_at

    early = make_step(0, 0, 30, 4.0, BASE_TIMESTAMP)
    diverged = make_step(9, 0, 32, float("nan"), FUTURE_TIMESTAMP)
    retried = make_step(0, 1, 10, 8.0, BASE_TIMESTAMP + timedelta(seconds=59.9))
    location = deliver(
        monitors.monitor_loss, "training_steps", [early, diverged], [early, retried]
    )
    expected = [
        (1, BASE_TIMESTAMP, 2, 1, 5.0, False),
        (1, FUTURE_TIMESTAMP, 1, 0, None, True),
    ]
    assert_rows_equal(KeyedTable(spark, location).read(), expected)


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT_BYTES, 0])
def test_late_sequences_update_daily_aggregates(
    spark, configure, deliver, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    embeddings = small.embeddings(spark, "1,,[1 2]")
    start_query = partial(monitors.monitor_embedding_misses, embeddings=embeddings)
    first_batch = [
        (1, None, [1, 2, 999_999], BASE_TIMESTAMP),
        (2, "a", [], FUTURE_TIMESTAMP),
        (3, "b", [-1], BASE_TIMESTAMP),
    ]
    second_batch = [first_batch[0], (4, "", [1], BASE_TIMESTAMP + timedelta(hours=23))]
    location = deliver(start_query, "token_sequences", first_batch, second_batch)
    expected = [
        ("", BASE_TIMESTAMP, 2, 4, 2, 0.5),
        ("a", FUTURE_TIMESTAMP, 1, 0, 0, None),
    ]
    assert_rows_equal(KeyedTable(spark, location).read(), expected)


@pytest.mark.parametrize("clear", [False, True])
def test_unpaired_first_moment_destabilizes_training_unless_cleared(
    spark, deliver, clear
):
    model = small.model()
    start_query = partial(
        training.train_continuously,
        model=replace(model, state=model.state * [[1], [1], [0]]),
        settings=small.SETTINGS,
        clear_unpaired_moments=clear,
    )
    location = deliver(
        start_query, "stored_examples", [(0, 0, [0.0] * 4, 1, BASE_TIMESTAMP)]
    )
    trained_model, _ = training.read_trained_model(spark, location)
    assert (0 < np.abs(trained_model.weights - model.weights).max() < 0.1) == clear
