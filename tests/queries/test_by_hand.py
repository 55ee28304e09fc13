"""Tests for report queries on small synthetic tables with hand-computed expected results."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import assert_rows_equal, create_df
from tokenloom.queries import examples, history, windows
from tokenloom.sources.tables import SCHEMAS, get_table_path

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# worker, step, attempt, epoch, round, example count, loss, duration (ms), end time offset (ms)
STEPS = [
    (0, 0, 0, 0, 0, 30, 9.0, 70, 70),
    (0, 0, 1, 0, 0, 30, 4.0, 100, 200),
    (0, 0, 1, 0, 0, 30, 4.0, 100, 200),
    (1, 0, 0, 0, 0, 10, 8.0, 150, 150),
    (0, 1, 0, 0, 1, 10, 2.5, 50, 500),
    (0, 10, 0, 1, 2, 20, 1.5, 40, 1040),
    (1, 10, 0, 1, 2, 20, math.nan, 40, 1200),
]
# worker, weights, first and second Adam moments (all for a single matrix row)
REPLICAS = [
    (0, [1.0, 2.0], [0.5, 0.5], None),
    (0, [1.0, 2.0], [0.5, 0.5], None),
    (1, [7.0, 10.0], [1.5, None], [2.0, 4.0]),
    (2, [math.inf], None, None),
]
# example ID, shard ID, features, label
EXAMPLES = [
    *((example_id, 1, [-1.0] * 25, 2) for example_id in range(100, 165)),
    (100, 1, [-1.0] * 25, 2),
    (7, 2, [66.0] + [0.0] * 24, 9999),
    (8, 2, [1.0] * 24, 1),
    (9, 2, [math.nan] + [0.0] * 24, None),
    (10, 2, [-1.0] + [0.0] * 24, 10_000),
]
SEQUENCES = [
    [1, 1, 1, 1, 5, 7],
    [1, 1, 1, 1, 5, 7],
    [1, 1, 1, 2, 5, 8],
    [1, 1, 1, 1, 6, 9],
    [1, 2],
]

EXPECTED = {
    history.loss_curve: [(1, 0, 2, 0, 40, 5.0), (1, 10, 2, 1, 20, 1.5)],
    history.training_loss: [
        (1, 0, 4.5, 2.5, None, False),
        (1, 1, 1.5, 1.5, -3.0, True),
    ],
    history.training_timing: [
        (1, 0, 2, 3, 50, 300, 500.0, 100.0),
        (1, 1, 1, 2, 40, 80, 200.0, 200.0),
    ],
    history.round_stragglers: [
        (1, 0, 2, 0, 170, 20, 70),
        (1, 1, 1, 0, 50, 0, 0),
        (1, 2, 2, 0, 40, 0, 0),
    ],
    history.training_report: [(1, 2, 2, 3, 5, 0.01, 600.0, 1.5)],
    history.parameter_average: [
        (1, 0, "b2", 0, 0, 2, 4.0, 1.0, 2.0),
        (1, 0, "b2", 0, 1, 2, 6.0, 0.5, 4.0),
    ],
    history.replica_drift: [
        (1, 0, 0, 2, 5.0, 4.0),
        (1, 0, 1, 2, 5.0, 4.0),
        (1, 0, 2, 0, None, None),
    ],
    examples.example_scan: [(1, 66, 1, 0, 0, 0, 65), (2, 4, 0, 1, 1, 1, 1)],
    examples.example_export: [
        (1, 0, 64, 100, 163, 128, 1600.0),
        (1, 1, 1, 164, 164, 2, 25.0),
        (2, 0, 1, 7, 7, 9999, 66.0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by-hand")
    tables = {
        "training_steps": [
            (
                1,
                *step[:5],
                0.01,
                *step[5:8],
                START_TIME + timedelta(milliseconds=step[8]),
            )
            for step in STEPS
        ],
        "replica_params": [
            (1, 0, worker, "b2", 0, *arrays) for worker, *arrays in REPLICAS
        ],
        "stored_examples": [(*example, START_TIME) for example in EXAMPLES],
        "token_sequences": [
            (seq_id, "feed", tokens, START_TIME)
            for seq_id, tokens in enumerate(SEQUENCES)
        ],
    }
    for name, values in tables.items():
        create_df(spark, values, SCHEMAS[name]).coalesce(1).write.parquet(
            get_table_path(tables_dir, name)
        )
    return str(tables_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED[query])


def test_feature_statistics_for_first_feature(spark, folder):
    # 66 values of -1 and one value of 66 have mean 0 and variance (66 + 66 * 66) / 67.
    stats_df = examples.feature_statistics(spark, folder)
    expected = [(0, 0, 67, 1, 0.0, math.sqrt(66), -1.0, 66.0)]
    assert_rows_equal(stats_df.filter("slot = 0 AND element_no = 0"), expected)
    assert stats_df.count() == 25


def test_accuracy_ceiling_increases_with_context_length(spark, folder):
    # With no context, predicting 7 is correct twice. One context token also identifies
    # target 9, and two context tokens also identify target 8.
    ceiling_rows = windows.context_accuracy_ceiling(spark, folder).collect()
    ceilings = sorted((row[0], row[-1]) for row in ceiling_rows)
    assert ceilings == list(enumerate([0.5, 0.75, 1.0, 1.0, 1.0, 1.0]))
