"""Test toxicity features against hand-computed values, and the model on held-out texts. All abusive text is synthetic."""

import math
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df, rows
from tokenloom.llm import toxicity
from tokenloom.llm.kernels import abuse
from tokenloom.llm.kernels.abuse import Lexicon, dense_features
from tokenloom.llm.model_store import (
    load_language_model,
    load_toxicity_model,
    save_toxicity_model,
)
from tokenloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING
from tokenloom.runtime import materialize

VOCABULARY = random_words(0, 300)
SYNTHETIC_TOXIC_WORDS = ["zorgle", "zorgles", "vrumpy"]
LABELS_SCHEMA = "doc_id long, toxic int"


def message(number):
    """Return a deterministic ``(doc_id, text)`` row. Every fourth message is toxic."""
    rng = random.Random(number)
    words = rng.choices(VOCABULARY, k=40) + rng.choices(
        SYNTHETIC_TOXIC_WORDS, k=3 * (number % 4 == 0)
    )
    return number, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels += [
        (0, 1),
        (4, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (-5, 0),
        (9004, 0),
        (777_777, 1),
    ]
    documents_df = create_documents_df(
        spark, [*map(message, range(300)), *EDGE_CASE_ROWS]
    )
    labels_df = create_df(spark, labels, LABELS_SCHEMA)
    return fit_toxicity_model(
        with_conflicting_columns(documents_df, "label"), labels_df, tree_count=4
    )


def test_dense_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU are an 1d10t!!", "you", "Idiot, it is sooo far from you", None]
    )
    empty_lexicon = Lexicon(*[np.empty(0, np.int64)] * 3, base_rate=0.5)
    features = pa.table(dense_features(texts, empty_lexicon)).to_pydict()
    assert features["insult_density"] == [1 / 4, 0, 1 / 7, 0]
    assert features["second_person_density"] == [1 / 4, 1, 1 / 7, 0]
    assert features["aimed_density"] == [1 / 4, 0, 0, 0]
    assert features["capitals"] == [3 / 18, 0, 1 / 30, 0]
    assert features["exclamations"] == [2 / 4, 0, 0, 0]
    assert features["stretched_letters"] == [0, 0, 1 / 7, 0]
    masked_features = dense_features(pa.array(["st*pid l0ser 42"]), empty_lexicon)
    assert masked_features["masked_letters"] == [2 / 4]


def test_held_out_messages_get_calibrated_scores(spark, model):
    scored_df = score_toxicity(
        create_documents_df(spark, list(map(message, range(300, 400)))), model
    )
    for doc_id, _, score in rows(scored_df):
        assert score == pytest.approx(float(doc_id % 4 == 0), abs=0.15)
    assert "Exchange" not in get_executed_plan(scored_df)


def reference_features(content, lexicon):
    """Compute the features in plain Python, relying on the library only for term hashing."""
    raw = content.encode()
    normalized = raw.lower().translate(bytes.maketrans(b"013457@$", b"oieastas"))
    words = [word.decode() for word in re.findall(rb"[a-z0-9\x80-\xff]+", normalized)]
    base_rate = lexicon.base_rate
    counts = zip(lexicon.terms, lexicon.toxic, lexicon.total)
    term_scores = {
        term: (toxic - n * base_rate) / (n + 10) / (1 - base_rate)
        for term, toxic, n in counts
    }
    terms = list(zip(*abuse.hash_terms(abuse.split_words(pa.array([content])))))
    word_scores = [term_scores.get(word_terms[0], 0) for word_terms in terms]
    stem_scores = [
        max(term_scores.get(term, 0) for term in word_terms[1:]) for word_terms in terms
    ]

    def find_hits(scores, threshold):
        return {pos for pos, score in enumerate(scores) if score >= threshold}

    insults, second_person = (
        {pos for pos, word in enumerate(words) if word in word_list.split()}
        for word_list in (abuse.INSULTS, abuse.SECOND_PERSON)
    )
    abusive = insults | find_hits(word_scores, 0.3) | find_hits(stem_scores, 0.3)
    targeted = {
        pos for pos in abusive if any(abs(pos - other) <= 4 for other in second_person)
    }
    tiers = [
        find_hits(scores, threshold)
        for threshold in (0.12, 0.3, 0.5)
        for scores in (word_scores, stem_scores)
    ]
    peak_densities = [
        max(
            (sum(abs(pos - other) <= 25 for other in hits) / 50 for pos in hits),
            default=0,
        )
        for hits in (insults, insults | find_hits(word_scores, 0.5), abusive)
    ]
    style_patterns = [
        rb"[!?]",
        rb"[!-/:-@\[-`{-~]",
        rb"(?i)[a-z][0-9@$*#!](?=[a-z])",
        rb"([A-z])(?=\1\1)",
    ]
    feature_hits = [
        insults,
        second_person,
        abusive,
        targeted,
        *tiers,
        *(re.findall(p, raw) for p in style_patterns),
    ]
    rates = [len(hits) / max(len(words), 1) for hits in feature_hits]
    return [
        *rates[:10],
        *peak_densities,
        *rates[10:],
        len(re.findall(rb"[A-Z]", raw)) / max(len(raw), 1),
    ]


def test_scores_match_reference_features_tree_traversal_and_calibration(
    spark, model, tmp_path
):
    model.trees.save(f"{tmp_path}/trees")
    node_rows = rows(
        spark.read.parquet(f"{tmp_path}/trees/data").select("treeID", "nodeData")
    )
    nodes = {(tree_id, node["id"]): node for tree_id, node in node_rows}
    documents = [
        *map(message, range(300, 340)),
        (1, ""),
        (2, "YOU z0rgle!! st*pid sooo idiot, é"),
    ]
    expected = []
    for doc_id, content in documents:
        features = reference_features(content, model.lexicon)
        margin = 0
        actual_features = dense_features(pa.array([content]), model.lexicon)
        assert np.concatenate(list(actual_features.values())) == pytest.approx(features)
        for tree_id, weight in enumerate(model.trees.treeWeights):
            node = nodes[tree_id, 0]
            while (split := node["split"])["featureIndex"] >= 0:
                go_left = (
                    features[split["featureIndex"]]
                    <= split["leftCategoriesOrThreshold"][0]
                )
                node = nodes[tree_id, node["leftChild" if go_left else "rightChild"]]
            margin += weight * node["prediction"]
        curve = (
            model.calibration.boundaries.toArray(),
            model.calibration.predictions.toArray(),
        )
        expected.append(
            (doc_id, content, np.interp(1 / (1 + math.exp(-2 * margin)), *curve))
        )
    assert_rows_equal(
        score_toxicity(create_documents_df(spark, documents), model), expected
    )


def pool_adjacent_violators(points):
    """Fit an isotonic regression to ``(score, label, weight)`` points and return the fitted value per score."""

    def weighted_mean(pool):
        return sum(label * weight for _, label, weight in pool) / sum(
            point[2] for point in pool
        )

    pools = []
    for _, ties in groupby(sorted(points), key=lambda point: point[0]):
        pools.append(list(ties))
        while len(pools) > 1 and weighted_mean(pools[-2]) > weighted_mean(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    return {score: weighted_mean(pool) for pool in pools for score, _, _ in pool}


def test_calibration_matches_reference_isotonic_regression(spark, monkeypatch):
    materialized_dfs = {}

    def materialize_spy(table, purpose):
        return materialized_dfs.setdefault(purpose, materialize(table, purpose))

    monkeypatch.setattr(toxicity, "materialize", materialize_spy)
    # Flip every seventh label so that the labels are not monotonic in the tree scores.
    labels = [
        (doc_id, int((doc_id % 4 == 0) != (doc_id % 7 == 0))) for doc_id in range(300)
    ]
    documents_df = create_documents_df(spark, list(map(message, range(300))))
    fitted_model = fit_toxicity_model(
        documents_df, create_df(spark, labels, LABELS_SCHEMA), tree_count=2
    )
    holdout_rows = materialized_dfs["toxicity-features"].filter("fold = 4").collect()
    points = [
        (fitted_model.trees.predictProbability(row.features)[1], row.label, 1)
        for row in holdout_rows
    ]
    prior = [(step / 20, step / 20, 4 / 21) for step in range(21)]
    expected = pool_adjacent_violators(points + prior)
    curve = (
        fitted_model.calibration.boundaries.toArray(),
        fitted_model.calibration.predictions.toArray(),
    )
    assert len(set(expected.values())) < len(expected)
    assert np.interp(list(expected), *curve) == pytest.approx(list(expected.values()))


def test_lexicon_over_broadcast_limit_raises_instead_of_truncating(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 128)
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)], LABELS_SCHEMA
    )
    with pytest.raises(ValueError, match="lexicon is too large"):
        fit_toxicity_model(
            create_documents_df(spark, list(map(message, range(100)))), labels_df
        )


def test_scores_edge_case_rows(spark, model):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS),
        "score",
        "features",
        "prediction",
        "label",
    )
    scored_df = score_toxicity(documents_df, model)
    assert sorted(scored_df.columns) == sorted(documents_df.columns)
    scores = rows(scored_df.select("text", "score"))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_load_returns_latest_saved_model_with_same_scores(spark, model, tmp_path):
    documents_df = create_documents_df(
        spark, [*map(message, range(300, 320)), *EDGE_CASE_ROWS]
    )
    for saved_model in (ToxicityModel(0.25), model):
        save_toxicity_model(spark, saved_model, tmp_path)
        loaded_model = load_toxicity_model(spark, tmp_path)
        assert_rows_equal(
            score_toxicity(documents_df, loaded_model),
            rows(score_toxicity(documents_df, saved_model)),
        )
    with pytest.raises(ValueError, match="no language model"):
        load_language_model(spark, tmp_path)


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_base_rate_without_both_classes(spark, labels, score):
    documents_df = create_documents_df(spark, [message(1)])
    constant_model = fit_toxicity_model(
        documents_df, create_df(spark, labels, LABELS_SCHEMA)
    )
    assert rows(score_toxicity(documents_df, constant_model).select("score")) == [
        (score,)
    ]
