"""Test the language ID GRU: gradient correctness and accuracy on synthetic languages."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df, rows
from tokenloom.llm.kernels.gru import PAD, ByteGru, byte_windows
from tokenloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tokenloom.llm.model_store import load_language_model, save_language_model

ALPHABETS = {"aa": "aeiklmn", "bb": "aeorstü", "cc": "aeбвгдж"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    data = [
        (text(seed, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(40)
    ]
    data += [(None, "xx"), ("123", "xx"), ("unlabelled", None), *data[:1] * 50]
    return fit_language_model(create_df(spark, data, LABELLED_SCHEMA), steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(tensor.astype(np.float64) for tensor in ByteGru.random(3, 2, rng))
    )
    windows, labels = byte_windows(pa.array([text(1, 15), "short"]))

    def compute_loss(weights):
        label_probs = weights.position_probabilities(windows)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(label_probs[(windows != PAD).T]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta, tensor = 1e-6 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: tensor + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, delta), rel=1e-4
        )


def test_predictions_use_bidirectional_context():
    network = ByteGru.random(8, 2, np.random.default_rng(0))
    windows, _ = byte_windows(pa.array(["axa", "bxa", "axb"]))
    assert len(set(network.position_probabilities(windows)[1, 0].round(5))) == 3


def test_classifies_unseen_texts_without_truncation(spark, model):
    unseen_seeds = range(90, 99)
    data = [
        (text(seed, 8, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in unseen_seeds
    ]
    data.append(
        (f"{text(1, 3_000, ALPHABETS['aa'])} {text(2, 9_000, ALPHABETS['bb'])}", "bb")
    )
    predictions_df = identify_languages(create_df(spark, data, LABELLED_SCHEMA), model)
    assert model.languages == tuple(ALPHABETS)
    for _, lang, predicted, score, probabilities in rows(predictions_df):
        assert predicted == lang and 0.6 < score == max(probabilities) <= 1
        assert sum(probabilities) == pytest.approx(1)
    assert "Exchange" not in get_executed_plan(predictions_df)


def reference_probabilities(network, content):
    """Run the GRU byte by byte in each direction, then pool the windows weighted by variance."""

    def softsign(x):
        return x / (1 + abs(x))

    total, data = 0, content.encode()
    for window in (data[start : start + 64] for start in range(0, len(data), 64)):
        logits = np.tile(network.bias.T.astype(float), (len(window), 1))
        for direction, positions in enumerate(
            [range(len(window)), range(len(window))[::-1]]
        ):
            state = np.zeros(network.inputs.shape[-1])
            for pos in positions:
                input_proj = network.inputs[:, 257 * direction + window[pos]]
                hidden_proj = state @ network.recurrent[:, direction]
                update, reset = 1 + softsign(input_proj[:2] + hidden_proj[:2])
                state = state + update / 2 * (
                    softsign(input_proj[2] + reset * hidden_proj[2]) - state
                )
                logits[pos] += network.outputs[direction] @ state
        mean = (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)
        total += len(window) * (mean.var() + 1e-6) * mean
    return total / total.sum()


def test_probabilities_match_reference_implementation(spark, model):
    data = list(
        enumerate(["a", text(1, 40, "aeiбüst"), text(2, 64, ALPHABETS["bb"])[:64]])
    )
    expected = [
        (doc_id, reference_probabilities(model.network, content))
        for doc_id, content in data
    ]
    predictions_df = identify_languages(create_documents_df(spark, data), model)
    assert_rows_equal(
        predictions_df.select("doc_id", "probabilities"), expected, tolerance=1e-4
    )


def test_unseen_scripts_and_encoded_data_are_filtered_out_but_still_classified(
    spark, model
):
    encoded = base64.b64encode(random.Random(1).randbytes(600)).decode()
    out_of_domain = [
        "Это обычный русский текст",
        "这是一段普通的中文",
        "هذا نص عربي عادي",
        encoded,
    ]
    in_domain = [
        text(91, 20, ALPHABETS["aa"]),
        text(92, 20, ALPHABETS["aa"]).title() + " 12 345",
        "a",
    ]
    df = create_documents_df(spark, list(enumerate(out_of_domain + in_domain)))
    assert_rows_equal(
        filter_by_language(df, model, min_score=0).select("text"), zip(in_domain)
    )
    assert identify_languages(df, model).filter("lang_pred = 'und'").isEmpty()


def test_fit_covers_all_languages_and_full_texts_or_raises(spark):
    df = create_df(spark, [(text(i, 3), f"l{i}") for i in range(300)], LABELLED_SCHEMA)
    assert len(fit_language_model(df, steps=1).languages) == 300
    with pytest.raises(ValueError, match="max_windows is too small"):
        fit_language_model(df, max_windows=1000)
    train_df = create_df(
        spark, [("ab " * 2_000 + "yz " * 2_000, "aa")], LABELLED_SCHEMA
    )
    test_df = create_documents_df(
        spark, [(1, "ab " * 9), (2, "yz " * 9), (3, "mn " * 9)]
    )
    filtered_df = filter_by_language(
        test_df, fit_language_model(train_df, max_windows=20, steps=1)
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,)])


def test_texts_without_letters_are_undetermined(spark, model):
    df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 🙂")]),
        "score",
        "lang_pred",
    )
    predictions = rows(
        identify_languages(df, model).select("text", "lang_pred", "score")
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for content, predicted, score in predictions:
        has_letter = any(map(str.isalpha, content or ""))
        assert (
            (predicted in ALPHABETS)
            == (predicted != "und")
            == (score > 0)
            == has_letter
        )


def test_filter_preserves_matching_rows(spark, model):
    texts = [text(1, 20, ALPHABETS["aa"]), text(1, 20, ALPHABETS["cc"]), "?", None]
    data = list(enumerate(texts, 1))
    df = with_conflicting_columns(create_documents_df(spark, data), "score")
    assert_rows_equal(
        filter_by_language(df, model), [(*row, "extra", "extra") for row in data[:2]]
    )
    assert rows(filter_by_language(df, model, wanted=("cc",)).select("doc_id")) == [
        (2,)
    ]


def test_predictions_are_robust_to_language_neutral_content(spark):
    def make_row(seed, lang, n_numbers):
        return (
            f"{text(seed, 30, ALPHABETS[lang])} {text(seed, n_numbers, '0123456789')}",
            lang,
        )

    train_rows = [make_row(seed, lang, 30) for lang in ALPHABETS for seed in range(40)]
    fitted_model = fit_language_model(
        create_df(spark, train_rows, LABELLED_SCHEMA), steps=150
    )
    test_df = create_df(
        spark, [make_row(99, lang, 600) for lang in ALPHABETS], LABELLED_SCHEMA
    )
    for _, lang, predicted, score, _ in rows(identify_languages(test_df, fitted_model)):
        assert predicted == lang and score > 0.6


def test_single_language_model_returns_score_of_one(spark):
    df = create_df(spark, [(text(1, 30), "aa"), ("a", "aa")], LABELLED_SCHEMA)
    predictions_df = identify_languages(df, fit_language_model(df, steps=1))
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("aa", 1)] * 2)


def test_fit_is_independent_of_partitioning(spark):
    df = create_df(
        spark, [(text(seed, 20), "ab"[seed % 2]) for seed in range(60)], LABELLED_SCHEMA
    )
    model_a, model_b = (
        fit_language_model(train_df, 20, steps=3)
        for train_df in (df, df.repartition(3))
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_loads_latest_saved_model_with_identical_predictions(spark, model, tmp_path):
    with pytest.raises(ValueError, match="no language model"):
        load_language_model(spark, tmp_path)
    df = create_documents_df(spark, EDGE_CASE_ROWS)
    for saved in (fit_language_model(create_df(spark, [], LABELLED_SCHEMA)), model):
        save_language_model(spark, saved, tmp_path)
        loaded = load_language_model(spark, tmp_path)
        assert_rows_equal(
            identify_languages(df, loaded), rows(identify_languages(df, saved))
        )


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    df = create_documents_df(spark, [(1, "words"), (2, "")])
    assert_rows_equal(
        identify_languages(df, untrained_model).select("lang_pred", "score"),
        [("und", 0)] * 2,
    )
    assert rows(filter_by_language(df, untrained_model)) == [(1, "words")]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
