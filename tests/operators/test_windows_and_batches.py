import random
from dataclasses import replace

import pytest
from tests import small
from tests.support import assert_rows_equal, create_df, rows
from tokenloom.operators import batching, numbering, windows

SEQUENCES_SCHEMA = "seq_id long, tokens array<int>"


def test_sliding_windows_pair_context_with_next_token(spark):
    sequences_df = create_df(
        spark, [(0, [15339, 8890, 1065, 40, 309, 9016])], SEQUENCES_SCHEMA
    )
    contexts = [15339, 8890, 1065], [8890, 1065, 40], [1065, 40, 309]
    expected = zip(range(3), contexts, [40, 309, 9016])
    assert_rows_equal(windows.sliding_windows(sequences_df, [], window=3), expected)


def test_emits_one_window_per_token_beyond_context_length(spark):
    sequences_df = create_df(
        spark,
        [(n, list(range(n))) for n in (0, 5, 6, 8)] + [(9, None)],
        SEQUENCES_SCHEMA,
    )
    counts_df = (
        windows.sliding_windows(sequences_df, ["seq_id"]).groupBy("seq_id").count()
    )
    assert_rows_equal(counts_df, [(6, 1), (8, 3)])


@pytest.mark.parametrize(
    ("tokens", "window", "expected"),
    [
        ([23, 23, 45, 56, 23], 3, ([45, 56, 23], 0, 2)),
        ([56, 23], 5, ([1, 1, 1, 56, 23], 3, 0)),
        ([7, 8, 9], 3, ([7, 8, 9], 0, 0)),
        ([], 3, ([1, 1, 1], 3, 0)),
    ],
)
def test_context_is_left_truncated_or_left_padded(spark, tokens, window, expected):
    sequences_df = create_df(spark, [(tokens,)], "tokens array<int>")
    assert_rows_equal(
        windows.with_fixed_length_context(
            sequences_df, replace(small.FORMAT, window=window)
        ),
        [expected],
    )


def test_batch_by_task_fills_batches_sequentially(spark):
    batched_df = batching.batch_by_task(
        spark.range(0, 260, numPartitions=2), first_shard=10
    )
    expected = [
        (shard, *batch) for shard in (10, 11) for batch in enumerate([64, 64, 2])
    ]
    assert_rows_equal(batching.build_batch_manifest(batched_df), expected)


def test_shard_count_comes_from_session_config(spark, configure):
    configure("spark.sql.shuffle.partitions", 1000)
    assert batching.get_shard_count(spark) == 1000
    configure(batching.SHARD_COUNT_SETTING, 7)
    assert batching.get_shard_count(spark) == 7


def test_batch_by_example_id_handles_sparse_ids(spark):
    ids = [-(2**62), -1, 0, 1, 2**16 - 1, 2**16, 2**16 + 1, 2**40]
    keys = [(example_id, 5) for example_id in ids * 2] + [(7, 6)]
    examples_df = create_df(spark, keys, "example_id long, shard_id long")
    expected = [(example_id, 5, index // 3) for index, example_id in enumerate(ids)] + [
        (7, 6, 0)
    ]
    assert_rows_equal(batching.batch_by_example_id(examples_df, batch_size=3), expected)


def test_random_order_depends_only_on_seed_and_keys(spark, configure):
    def get_row_numbers(n_partitions, seed):
        ids_df = spark.range(0, 500, numPartitions=n_partitions)
        numbered_df, count, _ = numbering.number_in_random_order(
            ids_df, ["id"], seed, "n"
        )
        assert count == 500
        return [row_number for _, row_number in sorted(rows(numbered_df))]

    baseline = get_row_numbers(2, seed=1)
    assert baseline != sorted(baseline) == list(range(500))
    configure("spark.sql.shuffle.partitions", 37)
    assert get_row_numbers(5, seed=1) == baseline != get_row_numbers(5, seed=2)
