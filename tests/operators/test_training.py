import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from tests import small
from tests.support import assert_rows_equal
from tokenloom.operators.vector_sum import SLICE_LENGTH, tree_sum_vectors
from tokenloom.operators.workload import WORKERS_SETTING, Workload


@pytest.mark.parametrize("fan_in", [3, 48])
def test_sums_vectors_across_all_tasks(spark, fan_in):
    base_vector = np.arange(2 * SLICE_LENGTH + 5, dtype=np.float32)

    def compute_partial_sums(batches):
        count = sum(map(len, batches))
        return (
            {"long": base_vector * count, "short": np.array([count])} if count else {}
        )

    sums = tree_sum_vectors(
        spark.range(0, 7, numPartitions=11),
        compute_partial_sums,
        tasks=11,
        fan_in=fan_in,
    )
    assert sums["short"].tolist() == [7] and np.array_equal(
        sums["long"], base_vector * 7
    )
    assert tree_sum_vectors(spark.range(0), compute_partial_sums, tasks=1) == {}


def test_read_round_prunes_files_and_assigns_one_task_per_worker(spark):
    settings = replace(small.SETTINGS, workers=2)
    with Workload.shuffled(
        small.examples(spark, 100), ["example_id"], settings
    ) as workload:
        assert workload.n_rounds == 5
        round_df = workload.read_round(1, tasks=2)
        assert all("round_no=1/" in path for path in round_df.inputFiles())
        partition_counts_df = round_df.groupBy("worker", spark_partition_id()).count()
        assert_rows_equal(partition_counts_df, [(0, 0, 12), (1, 1, 12)])


def test_worker_count_depends_on_settings_not_dataset_size(spark, configure):
    def get_worker_count(n_examples, **overrides):
        settings = replace(small.SETTINGS, averaging_steps=1000, **overrides)
        with Workload.shuffled(
            small.examples(spark, n_examples), ["example_id"], settings
        ) as workload:
            return workload.n_workers

    assert (
        get_worker_count(2)
        == get_worker_count(20_000)
        == spark.sparkContext.defaultParallelism
    )
    configure(WORKERS_SETTING, 3)
    assert (get_worker_count(50), get_worker_count(50, workers=5)) == (3, 5)


def test_by_shard_writes_one_file_per_round(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Workload.by_shard(small.examples(spark, 100), small.SETTINGS) as workload:
        assert len(workload.read_all().inputFiles()) == workload.n_rounds == 6


def test_remaining_shards_are_distributed_evenly_across_tasks(spark):
    # Only every third of the 24 shards has enough examples for a second round.
    shard_id = expr("if(example_id < 24, example_id, example_id % 8 * 3)")
    examples_df = small.examples(spark, 24 + 8 * 12).withColumn("shard_id", shard_id)
    with Workload.by_shard(examples_df, small.SETTINGS) as workload:
        partition_counts_df = (
            workload.read_round(1, tasks=8).groupBy(spark_partition_id()).count()
        )
        assert_rows_equal(partition_counts_df, [(task, 1) for task in range(8)])
