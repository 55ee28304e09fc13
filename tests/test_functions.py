import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import create_df, rows
from tokenloom.functions import arrays, text, vectors

VOCABULARY = "byte_bpe_50k"


def apply_column_function(spark, function, values, data_type):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result for (result,) in rows(df.coalesce(1).select(function(F.col("value"))))
    ]


def test_words_splits_on_spaces_only(spark):
    assert apply_column_function(spark, text.words, ["a  b\tc,", " "], "string") == [
        ["a", "b\tc,"],
        [],
    ]


def test_all_finite_rejects_null_nan_and_infinity(spark):
    inputs = [
        [],
        [0.0, -1e308],
        None,
        [None],
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
    ]
    assert (
        apply_column_function(spark, arrays.all_finite, inputs, "array<double>")
        == [True] * 2 + [False] * 6
    )


def test_all_token_ids_rejects_null_and_negative_ids(spark):
    inputs = [[], [0, 7], None, [None], [3, None], [-1], [3, -2]]
    assert (
        apply_column_function(spark, arrays.all_token_ids, inputs, "array<int>")
        == [True] * 2 + [False] * 5
    )


def test_fallback_vector_is_determined_by_seed_and_key(spark):
    def get_fallback_vectors(seed):
        return apply_column_function(
            spark,
            lambda _: vectors.fallback_vector(["value"], 2, seed),
            [7, 7, 8],
            "int",
        )

    vector, same_key_vector, other_key_vector = get_fallback_vectors(42)
    assert vector[0] == pytest.approx(0.4336615272584522, abs=1e-15)
    assert vector == same_key_vector != other_key_vector
    assert get_fallback_vectors(43)[0] != vector
    np.testing.assert_allclose(
        vectors.fallback_vectors(["7", "8"], 2, 42),
        [vector, other_key_vector],
        atol=1e-14,
    )


def test_positional_terms():
    sine, interleaved = map(vectors.positional_terms, ("sine", "interleaved"))
    assert not sine[0].any() and not vectors.positional_terms("none").any()
    np.testing.assert_allclose(
        sine[1],
        [0.841470985, 0.025116223, 0.000630957, 0.000015849, 0.000000398],
        atol=1e-9,
    )
    assert interleaved[0].tolist() == [0, 1, 0, 1, 0]
    np.testing.assert_allclose(interleaved[:, 2] ** 2 + interleaved[:, 3] ** 2, 1)


@pytest.mark.parametrize("width", [3, 300])
def test_concatenates_vectors_of_any_width_without_codegen_fallback(
    spark, configure, width
):
    configure("spark.sql.codegen.fallback", "false")
    positional_encoding = np.random.default_rng(0).normal(size=(2, width))
    vectors_df = spark.range(1, 2).selectExpr(
        f"array_repeat(double(id), {width}) AS a",
        f"array_repeat(double(-id), {width}) AS b",
    )
    features_df = vectors_df.select(
        vectors.concat_with_positional_encoding(["a", "b"], positional_encoding).alias(
            "features"
        )
    )
    [(features, abs_sum)] = rows(
        features_df.select("*", arrays.absolute_sum("features", 2 * width))
    )
    assert features == (positional_encoding + [[1], [-1]]).ravel().tolist()
    assert abs_sum == pytest.approx(np.abs(features).sum())


def test_label_is_token_id_modulo_class_count(spark):
    token_ids = [9016, 10000, 15339]
    labels = apply_column_function(
        spark, lambda col: vectors.token_to_label(col, 10000), token_ids, "int"
    )
    assert labels == [9016, 0, 5339]


def test_dense_one_hot_vectors(spark):
    result = apply_column_function(
        spark, lambda col: vectors.dense_one_hot(col, 4), range(4), "int"
    )
    assert result == np.eye(4).tolist()
