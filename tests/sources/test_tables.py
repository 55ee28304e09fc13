"""Tests for conforming stored tables to their declared schemas."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows_equal, get_executed_plan, create_df
from tokenloom.operators.examples import valid_examples
from tokenloom.sources.tables import conform_to_schema, read_table

DECLARED_SCHEMA = "key bigint, features array<double>"


@pytest.mark.parametrize(("number", "key"), [("double", "bigint"), ("float", "int")])
def test_reorders_and_casts_columns_to_declared_schema(spark, number, key):
    schema = f"features array<{number}>, extra string, key {key}"
    conformed_df = conform_to_schema(
        create_df(spark, [([0.5, None], "a", 1), (None, "b", None)], schema),
        DECLARED_SCHEMA,
    )
    assert conformed_df.dtypes == [("key", "bigint"), ("features", "array<double>")]
    assert_rows_equal(conformed_df, [(1, [0.5, None]), (None, None)])


def test_rejects_missing_column_and_incompatible_type(spark):
    with pytest.raises(ValueError, match="lacks the columns features"):
        conform_to_schema(create_df(spark, [], "key bigint"), DECLARED_SCHEMA)
    with pytest.raises(AnalysisException):
        conform_to_schema(
            create_df(spark, [], "key string, features array<double>"), DECLARED_SCHEMA
        )


def test_arrays_of_declared_type_are_validated_without_copying(spark, data_dir):
    valid_df = valid_examples(read_table(spark, data_dir, "stored_examples"))
    assert "lambdafunction" not in get_executed_plan(valid_df)
