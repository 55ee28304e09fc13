"""Test the estimators on inputs large enough to make their results approximate."""

import pytest

from tests.support import rows
from tokenloom.operators import estimates


def test_finds_frequent_contexts_when_sketches_exceed_capacity(spark):
    # Contexts 1, 2 and 3 have frequencies of 2%, exactly 1% and 0.4%; all others occur once.
    token_expr = "CASE WHEN id % 50 = 0 THEN 1 WHEN id % 100 = 1 THEN 2 WHEN id % 250 = 2 THEN 3 END"
    windows_df = spark.range(200_000).selectExpr(
        f"array(coalesce({token_expr}, -id)) AS context"
    )
    result = sorted(
        rows(estimates.estimate_frequent_contexts(windows_df, support=0.01))
    )
    assert result == [
        ("1", pytest.approx(4000, abs=1000), 200_000),
        ("2", pytest.approx(2000, abs=1000), 200_000),
    ]


def test_window_sampling_is_uniform_and_deterministic(spark):
    # File 0 has one sentence with 30,000 windows; file 1 has 30,000 single-window sentences.
    runs_df = spark.range(30_001).selectExpr(
        "sign(id)::bigint AS file_id",
        "id AS sent_idx",
        "0 AS start",
        "array()::array<int> AS lead",
        "sequence(1, if(id = 0, 30005, 6)) AS tokens",
    )
    sample_df, total = estimates.sample_windows(runs_df, size=4000, seed=1)
    assert total == 60_000
    counts_by_file = dict(rows(sample_df.groupBy("file_id").count()))
    assert counts_by_file == pytest.approx({0: 2000, 1: 2000}, rel=0.1)
    resampled_df, _ = estimates.sample_windows(
        runs_df.repartition(3), size=4000, seed=1
    )
    assert sorted(rows(resampled_df)) == sorted(rows(sample_df))
