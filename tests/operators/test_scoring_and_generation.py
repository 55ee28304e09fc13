import math
from dataclasses import replace

import numpy as np
import pytest
from tests import small
from tests.support import assert_rows_equal, create_df, rows
from tokenloom.functions import scoring
from tokenloom.operators import evaluation

EXAMPLES_SCHEMA = "features array<double>, label int"
REQUESTS_SCHEMA = "prompt_id long, prompt string, n_tokens int"
ZERO_FEATURES = [0.0] * 4


def make_model(biases, identity=False):
    """Build a model whose logits are ``biases``, plus the features if ``identity`` is set."""
    model = small.model()
    model.state[:] = 0
    hidden, output = model.shape.layers(model.weights)
    output[-1, : len(biases)] = biases
    hidden[:4, :4] = output[:4, :4] = np.eye(4) * identity
    return model


def test_ties_resolve_to_lowest_class_id(spark):
    model = make_model([0, 2, 2, 1])
    [(prediction, rank, top_tokens, probabilities)] = rows(
        create_df(spark, [(ZERO_FEATURES, 2)], EXAMPLES_SCHEMA).select(
            scoring.predict("features", model).alias("prediction"),
            scoring.label_rank("features", "label", model).alias("rank"),
            scoring.top_tokens("features", model, 5).alias("top"),
            scoring.class_probabilities("features", model).alias("probabilities"),
        )
    )
    assert (prediction, rank, [token["token_id"] for token in top_tokens]) == (
        1,
        2,
        [1, 2, 3, 0, 4],
    )
    for token in top_tokens:
        assert token["probability"] == pytest.approx(probabilities[token["token_id"]])
    assert len(probabilities) == 8 and sum(probabilities) == pytest.approx(1)


def test_log_probability_stays_finite_on_underflow(spark):
    examples_df = create_df(
        spark, [(ZERO_FEATURES, 1), (None, 99), (None, None)], EXAMPLES_SCHEMA
    ).coalesce(2)
    scored_df = evaluation.score_examples(examples_df, make_model([5000]))
    assert_rows_equal(
        scored_df, [(1, 0, 1.0, -5000.0), (99, None, None, None), (None,) * 4]
    )


def test_zero_weight_model_has_uniform_baseline_loss(spark):
    summary_df = evaluation.evaluate(small.examples(spark, 10), make_model([]))
    assert summary_df.first().loss == pytest.approx(math.log(8))


def test_macro_averages(spark):
    labels, predictions = [0, 0, 1, 1], [0, 1, 1, 1]
    examples_df = create_df(
        spark, zip(np.eye(4)[predictions].tolist(), labels), EXAMPLES_SCHEMA
    )
    summary_df = evaluation.evaluate(examples_df, make_model([], identity=True)).drop(
        "loss"
    )
    assert_rows_equal(summary_df, [(4, 0.75, 5 / 6, 0.75, 11 / 15)])
