from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id
from tests import small
from tests.support import assert_rows_equal, create_df, rows
from tokenloom.operators import embedding_file, lookup

LINES_SCHEMA = "line_no long, line_text string"
CONTEXTS_SCHEMA = "id long, context array<int>"


def test_load_vectors_parses_id_and_vector(spark):
    lines_df = create_df(spark, [(0, "1,2 ,[2.123 523.23112 0.112]")], LINES_SCHEMA)
    vectors_df = embedding_file.load_vectors(lines_df, width=3, strict=True)
    assert rows(vectors_df) == [(1, 0, "2 ", [2.123, 523.23112, 0.112])]


def test_load_vectors_keeps_first_valid_line_per_id(spark):
    texts = [
        "7,a,[1]",
        "7,b,[1 1]",
        "7,c,[2 2]",
        "11,,,[0.1 0.2]",
        "58,[,[0.1 0.2]",
        "x,a,[1 2]",
    ]
    lines_df = create_df(spark, enumerate(texts), LINES_SCHEMA)
    expected = [(7, 1, "b", [1, 1]), (11, 3, ",", [0.1, 0.2]), (58, 4, "[", [0.1, 0.2])]
    assert_rows_equal(embedding_file.load_vectors(lines_df, width=2), expected)
    rejected_df = embedding_file.rejected_lines(lines_df, width=2).drop("line_text")
    assert_rows_equal(
        rejected_df, [(0, "bad_width"), (2, "repeated_id"), (5, "bad_id")]
    )
    with pytest.raises(ValueError, match="line 0 .* bad_width"):
        embedding_file.load_vectors(lines_df, width=2, strict=True)


def test_short_vector_parsing_matches_python_float(spark):
    def reference_parse(vector_text):
        try:
            vector = [float(item) for item in vector_text.split(" ") if item]
        except ValueError:
            return "bad_number", None
        return (None, vector) if len(vector) == 2 else ("bad_width", None)

    vector_texts = [
        "".join(chars) for size in range(6) for chars in product("1.e- d", repeat=size)
    ]
    lines_df = create_df(
        spark, enumerate(f"7,a,[{items}]" for items in vector_texts), LINES_SCHEMA
    )
    parsed_df = embedding_file.parse_lines(lines_df, width=2).select(
        "line_no", "problem", "vector"
    )
    assert_rows_equal(
        parsed_df,
        [
            (line_no, *reference_parse(items))
            for line_no, items in enumerate(vector_texts)
        ],
    )


def test_validates_last_element_of_wide_vector(spark):
    texts = [
        f"7,a,[{'-0.5e1 ' * 49_999}{last}]" for last in ("2", "2f", "1e999", "2\n")
    ]
    parsed_df = embedding_file.parse_lines(
        create_df(spark, enumerate(texts), LINES_SCHEMA), width=50_000
    )
    assert_rows_equal(
        parsed_df.select("line_no", "problem"), enumerate([None, *["bad_number"] * 3])
    )


def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_lookup = lookup.Lookup.sized(
        create_df(spark, [(11, "x")], "k int, v string"), "k", max_rows=10**9
    )
    joined_df = large_lookup.join(spark.range(8000), "11", ["id"]).filter("v = 'x'")
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


def test_occurrence_fill_varies_by_slot_and_is_independent_of_partitioning(spark):
    fmt = replace(small.FORMAT, fill="occurrence")
    embeddings = small.embeddings(spark, "1,a,[1 2]", fmt=fmt).materialized()
    contexts_df = create_df(spark, [(0, [5, 5]), (1, [5, 1])], CONTEXTS_SCHEMA)

    def collect_features(df):
        return dict(
            rows(embeddings.features(df, ["id"], "none").select("id", "features"))
        )

    baseline = collect_features(contexts_df)
    assert baseline[1][2:] == [1, 2] and len({*baseline[0], *baseline[1]}) == 8
    assert collect_features(contexts_df.repartition(3)) == baseline
