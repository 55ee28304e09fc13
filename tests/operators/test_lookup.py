"""Test the skew-aware (hot/cold key) lookup join against a standard Spark join."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests import small
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    rows,
    track_rows_read,
)
from tokenloom.operators.embeddings import Embeddings
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup

# A third of the rows share one join key. Null and a key missing from the lookup table are also hot.
MOSTLY_HOT_KEY_EXPR = (
    "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 6 = 1 THEN 7 WHEN id % 6 != 2 THEN id END"
)
MOSTLY_COLD_KEY_EXPR = "if(id % 3 = 0, 4, id)"


@pytest.fixture
def table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "int(id) AS k", "nullif(-id, -6) AS v"
    )
    return lookup_df.union(create_df(spark, [(None, 1)], "k int, v long"))


def create_keyed_df(spark, key_expr):
    return spark.range(3000).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "key", [MOSTLY_HOT_KEY_EXPR, "id % 5"], ids=["mixed", "all hot"]
)
def test_lookup_join_matches_standard_join(spark, table, key, how):
    expected_df = (
        create_keyed_df(spark, key).join(table, expr("key = k"), how).drop("k")
    )
    joined_df = Lookup(table, "k").join(create_keyed_df(spark, key), "key", ["id"], how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, rows(expected_df))


def test_shuffles_only_cold_rows_without_replicating_lookup_table(spark, table):
    (hot_df, broadcast_lookup), (cold_df, shuffle_lookup) = Lookup(table, "k").divide(
        create_keyed_df(spark, MOSTLY_HOT_KEY_EXPR), ["key"]
    )
    assert_rows_equal(broadcast_lookup.table, [(4, -4)])
    assert (hot_df.count(), cold_df.count()) == (2001, 999)
    assert "hashpartitioning" not in get_executed_plan(
        broadcast_lookup.join(hot_df, "key", ["id"])
    )
    plan = get_executed_plan(shuffle_lookup.join(cold_df, "key", ["id"]))
    assert plan.count("SortMergeJoin") == 1 and "Generate" not in plan


def test_shuffle_join_spreads_hot_key_across_partitions(spark, table):
    joined_df = Lookup(table, "k").join(
        create_keyed_df(spark, MOSTLY_COLD_KEY_EXPR), "key", ["id"]
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 500
    assert joined_df.filter("v = -4").count() == 1001


def test_broadcast_limit_caps_hot_key_count(spark, configure, table):
    configure(BROADCAST_LIMIT_SETTING, 64 * 50)
    skewed_df = spark.range(100_000).selectExpr(
        "id", "if(id % 2 = 0, id % 40, id % 3000) AS key"
    )
    *_, (_, shuffle_lookup) = Lookup(table, "k").divide(skewed_df, ["key"])
    assert_rows_equal(
        shuffle_lookup.hot.select("_hot_key"), [(key,) for key in range(0, 40, 2)]
    )


def test_join_handles_empty_input_and_empty_lookup_table(spark, table):
    assert (
        Lookup(table, "k")
        .join(create_keyed_df(spark, "id").limit(0), "key", ["id"])
        .isEmpty()
    )
    assert (
        Lookup(table.limit(0), "k")
        .join(create_keyed_df(spark, MOSTLY_HOT_KEY_EXPR), "key", ["id"])
        .count()
        == 3000
    )


def test_features_for_hot_and_cold_tokens_match_broadcast_join(spark, configure):
    lines = [f"{token},word,[{token} 0.5]" for token in range(60_000, 63_000, 2)]
    first_expr = "if(id % 9 = 0, 60000 + id, 60002)"
    second_expr = "if(id % 7 = 0, 60000 + id, id % 3)"
    contexts_df = spark.range(3000).selectExpr(
        "id", f"array(int({first_expr}), int({second_expr})) AS context"
    )
    expected = rows(
        small.embeddings(spark, *lines).features(contexts_df, ["id"], "sine")
    )
    configure(BROADCAST_LIMIT_SETTING, 2**12)
    features_df = (
        small.embeddings(spark, *lines)
        .materialized()
        .features(contexts_df, ["id"], "sine")
    )
    assert_rows_equal(features_df, expected)
    assert get_executed_plan(features_df).count("Union") == 1


def test_text_embeddings_are_loaded_lazily(spark, tmp_path):
    source_df = create_df(spark, [(0, "1,a,[1 2]")], "line_no long, line_text string")
    source_df.write.parquet(f"{tmp_path}/f")
    with track_rows_read(spark) as get_rows_read:
        lines_df = spark.read.parquet(f"{tmp_path}/f")
        embeddings = Embeddings.from_lines(lines_df, small.FORMAT).for_text()
        assert embeddings.lookup.is_small and get_rows_read() == 0
