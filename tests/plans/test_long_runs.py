"""Tests for the resource usage of training runs with many averaging rounds."""

from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import small
from tests.support import track_bytes_collected
from tokenloom.model.network import Model
from tokenloom.operators.workload import Workload
from tokenloom.streaming.sinks import read_stream
from tokenloom.streaming.training import read_trained_model, train_continuously

FORMAT = replace(small.FORMAT, class_count=20_000)
SETTINGS = replace(small.SETTINGS, averaging_steps=1, workers=2, epochs=1)
INITIAL_MODEL = Model.untrained(FORMAT, SETTINGS)
STATE_BYTES = INITIAL_MODEL.state.nbytes
ROUNDS = 6


@pytest.fixture(scope="module")
def examples(spark):
    return small.examples(spark, ROUNDS * SETTINGS.workers * SETTINGS.rows_per_round)


@pytest.fixture(scope="module")
def workload(examples):
    with Workload.shuffled(examples, ["example_id"], SETTINGS) as shuffled_workload:
        yield shuffled_workload


def test_streaming_collects_one_model_state_per_micro_batch(spark, examples, tmp_path):
    input_path = f"{tmp_path}/inbox"
    output_path = f"{tmp_path}/output"
    examples.withColumn(
        "exported_at", lit(datetime(2025, 3, 1, tzinfo=UTC))
    ).write.parquet(input_path)
    stream_df = read_stream(spark, input_path, "stored_examples")
    query = train_continuously(
        stream_df, INITIAL_MODEL, output_path, SETTINGS, available_now=True
    )
    query.awaitTermination()
    with track_bytes_collected(spark, group=str(query.runId)) as get_bytes_collected:
        assert STATE_BYTES < get_bytes_collected() < 1.5 * STATE_BYTES
    assert read_trained_model(spark, output_path)[1] == examples.count()
