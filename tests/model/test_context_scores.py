"""Test context scoring with per-token factorization."""

from dataclasses import replace

import numpy as np
import pytest

from tests import small
from tokenloom.model.scorer import Scorer

FORMAT = replace(small.FORMAT, window=3, class_count=300)
TOKEN_COUNT = 12


def make_context_features(count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(TOKEN_COUNT, FORMAT.embedding_width))
    ids = rng.integers(TOKEN_COUNT, size=(count, FORMAT.window))
    return vectors[ids].reshape(count, FORMAT.input_size)


@pytest.mark.parametrize("hidden_size", [2, 6])
@pytest.mark.parametrize(("count", "scale"), [(0, 1), (5, 1), (2000, 1), (2000, 1000)])
def test_factorized_scores_match_full_row_scores(hidden_size, count, scale):
    scorer = Scorer(small.model(FORMAT, hidden_size))
    features = make_context_features(count) * scale
    actual = scorer.rank_contexts(features, FORMAT.window)
    expected = scorer.rank(features)
    assert np.array_equal(actual.classes, expected.classes)
    np.testing.assert_allclose(actual.logits, expected.logits, rtol=1e-12)
    np.testing.assert_allclose(actual.normalizer, expected.normalizer, rtol=1e-12)


def test_exp_is_computed_per_token_not_per_context(monkeypatch):
    scorer = Scorer(small.model(FORMAT))
    input_sizes = []
    original_exp = np.exp
    monkeypatch.setattr(
        np, "exp", lambda x, out: input_sizes.append(x.size) or original_exp(x, out=out)
    )
    scorer.rank_contexts(make_context_features(2000), FORMAT.window)
    assert sum(input_sizes) == FORMAT.window * TOKEN_COUNT * FORMAT.class_count


def test_tie_between_distant_classes_resolves_to_lowest_index():
    model = small.model(FORMAT)
    model.state[:] = 0
    model.shape.layers(model.weights)[1][-1, [140, 141, 290]] = 2
    assert (
        Scorer(model).rank_contexts(make_context_features(2000), FORMAT.window).classes
        == 140
    ).all()
