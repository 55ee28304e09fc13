"""Test deduplication under skew: when one row makes up a third of a table, no task should get all its duplicates."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, get_executed_plan, create_df
from tokenloom import runtime
from tokenloom.operators.batching import batch_by_example_id
from tokenloom.operators.copies import deduplicate_by_keys, deduplicate_within_batches

SIZE = 30_000
IDS = [example_id for example_id in range(SIZE) if example_id % 3 or not example_id]


@pytest.fixture
def repeated(spark, tmp_path):
    ids_df = spark.range(SIZE, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS example_id"
    )
    examples_df = ids_df.selectExpr(
        "*", "1L AS shard_id", "array(double(example_id)) AS features"
    )
    examples_df.write.parquet(f"{tmp_path}/inbox")
    return spark.read.parquet(f"{tmp_path}/inbox")


@pytest.fixture
def all_tables_large(monkeypatch):
    monkeypatch.setattr(runtime, "ONE_TASK_BYTES", -1)


def test_hot_key_keeps_one_row_per_arrow_batch(repeated, all_tables_large):
    counts_df = (
        deduplicate_within_batches(repeated, "example_id").groupBy("example_id").count()
    )
    assert_rows_equal(
        counts_df, [(example_id, 1 if example_id else 3) for example_id in IDS]
    )


@pytest.mark.parametrize(
    "keys", [[], [(1, "a"), (1, "b"), (1, None), (None, "a"), (None, None)]]
)
def test_composite_key_deduplication_is_null_safe(spark, all_tables_large, keys):
    df = create_df(spark, keys * 3, "place long, key0 string").coalesce(1)
    assert_rows_equal(deduplicate_within_batches(df, "place", "key0"), keys)


def test_small_tables_skip_python_batch_deduplication(repeated):
    assert deduplicate_within_batches(repeated, "example_id") is repeated
    assert "Python" not in get_executed_plan(
        deduplicate_by_keys(repeated, "example_id")
    )


def test_batching_deduplicates_locally_before_shuffling_features(
    repeated, all_tables_large
):
    batched_df = batch_by_example_id(repeated, batch_size=7)
    expected = [
        (example_id, 1, [float(example_id)], index // 7)
        for index, example_id in enumerate(IDS)
    ]
    assert_rows_equal(batched_df, expected)
    plan = get_executed_plan(batched_df)
    assert plan[: plan.index("_is_first")].count("Exchange") == 1


def test_streaming_drops_most_hot_key_duplicates_before_state_store(
    spark, repeated, tmp_path
):
    stream_df = spark.readStream.schema(repeated.schema).parquet(f"{tmp_path}/inbox")
    writer = deduplicate_by_keys(stream_df, "example_id").writeStream.trigger(
        availableNow=True
    )
    query = writer.start(f"{tmp_path}/output", checkpointLocation=f"{tmp_path}/state")
    query.awaitTermination()
    output_df = spark.read.parquet(f"{tmp_path}/output").select(
        "example_id", col("features")[0]
    )
    assert_rows_equal(
        output_df, [(example_id, float(example_id)) for example_id in IDS]
    )
    [state_operator] = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 2
