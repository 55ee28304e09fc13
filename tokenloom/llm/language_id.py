"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample, broadcast, and applied to the full text of every
document without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from tokenloom.llm.frames import (
    temp_column_name,
    text_or_empty,
    text_udf,
    with_struct_fields,
)
from tokenloom.llm.kernels import byte_pairs, gru
from tokenloom.runtime import create_local_df
from tokenloom.settings import require_at_least

UNDETERMINED = "und"
MIN_SCORE = 0.4
MIN_KNOWN_PAIR_RATIO = 0.5

# Minimum sample quota per language, in windows.
_LANGUAGE_WINDOWS = 10


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its class labels, and the byte pairs known from those languages.

    All fields are empty if there was no labelled training data.
    """

    languages: tuple[str, ...] = ()
    network: gru.ByteGru | None = None
    known_pairs: np.ndarray | None = None


def fit_language_model(
    labelled_df: DataFrame,
    max_windows: int = 20_000,
    units: int = 16,
    steps: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train on ``(text, lang)`` rows, ignoring those with a null ``lang`` or no letters.

    The sample has at most ``max_windows`` 64-byte windows, with an equal quota per language, drawn
    evenly from the full length of each language's distinct texts. It depends on the texts and the
    seed, not on row order or partitioning. Raises ``ValueError`` if ``max_windows`` is too small to
    cover every language. ``units`` is the hidden state size per direction.
    """
    require_at_least(1, max_windows=max_windows, units=units, steps=steps)
    examples_df = labelled_df.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    )
    valid_df = examples_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    sample = _sample_windows(valid_df, max_windows, seed)
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = sample["excerpt"].combine_chunks()
    rng = np.random.default_rng(seed)
    network = gru.ByteGru.random(units, len(languages), rng)
    gru.fit(network, gru.byte_windows(excerpts)[0], labels, steps, rng)
    return LanguageModel(
        tuple(languages), network, byte_pairs.known_pairs(excerpts, labels)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``probabilities`` to each row, based only on its text.

    ``probabilities`` holds each language's probability averaged over the text's bytes, in the order
    of ``model.languages``. Spans that fit all languages equally are down-weighted. ``lang_pred`` is
    the most likely language, with ties going to the first, and ``score`` is its probability.

    Texts that are null or have no letters get ``und`` and zeros, as do all texts if the model has
    no languages. Texts are never truncated. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the same names as the results are overwritten.
    """
    return with_struct_fields(
        documents, _prediction_column(documents.sparkSession, model, 0)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: tuple[str, ...] | None = None,
    min_score: float = MIN_SCORE,
    min_known_pair_ratio: float = MIN_KNOWN_PAIR_RATIO,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``.

    The network always predicts one of its languages, even for an unseen script or encoded data, so
    a text is also dropped if the fraction of its byte pairs known from any language is below
    ``min_known_pair_ratio``. Texts without letters are always dropped; a model with no languages
    keeps all other rows. Texts are never truncated, and all columns are unchanged.
    """
    if not model.languages:
        return documents.filter(_has_letter(text_or_empty()))
    spark = documents.sparkSession
    temp_col = temp_column_name()
    prediction = col(temp_col)
    predicted_df = documents.withColumn(
        temp_col, _prediction_column(spark, model, min_known_pair_ratio)
    )
    is_wanted = prediction["lang_pred"].isin(
        *(model.languages if wanted is None else wanted)
    )
    return predicted_df.filter(is_wanted & (prediction["score"] >= min_score)).drop(
        temp_col
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_windows(valid_df: DataFrame, max_windows: int, seed: int) -> pa.Table:
    """Sample ``(lang, excerpt)`` windows from each text at a fixed stride from a random offset."""
    texts_df = valid_df.selectExpr(
        "lang",
        "binary(text) AS content",
        f"ceil(octet_length(text) / {gru.WINDOW}) AS n_windows",
        f"shiftrightunsigned(xxhash64({seed}, text), 11) / {2**53} AS start",
    )
    window_counts_df = (
        texts_df.drop("content").distinct().groupBy("lang").agg(F.sum("n_windows"))
    )
    windows_by_lang = dict(
        window_counts_df.limit(max_windows // _LANGUAGE_WINDOWS + 1).collect()
    )
    sample_size_error = ValueError(
        "max_windows is too small to learn all the labelled languages"
    )
    if len(windows_by_lang) * _LANGUAGE_WINDOWS > max_windows:
        raise sample_size_error
    stride_rows = [
        {"lang": lang, "distance": max(total * len(windows_by_lang) / max_windows, 1.0)}
        for lang, total in windows_by_lang.items()
    ]
    strides_df = create_local_df(
        valid_df.sparkSession, stride_rows, "lang string, distance double"
    )
    first_byte = f"int((start + turn) * distance) * {gru.WINDOW} + 1"
    excerpts_df = (
        texts_df.join(broadcast(strides_df), "lang")
        .withColumn("n_drawn", expr("ceil(n_windows / distance - start)"))
        .filter("n_drawn > 0")
        .selectExpr("*", "explode(sequence(0, n_drawn - 1)) AS turn")
        .selectExpr(
            "lang", f"substring(content, {first_byte}, {gru.WINDOW}) AS excerpt"
        )
        .filter("length(excerpt) > 0")
        .distinct()
    )
    sample = (
        excerpts_df.orderBy(xxhash64("excerpt"), "lang").limit(max_windows).toArrow()
    )
    if len(sample["lang"].unique()) < len(windows_by_lang):
        raise sample_size_error
    return sample


def _prediction_column(
    spark: SparkSession, model: LanguageModel, min_known_pair_ratio: float
) -> Column:
    """Build the prediction struct column.

    Texts with no letters or a known-pair ratio below ``min_known_pair_ratio`` are undetermined.
    """
    if not model.languages:
        empty_probabilities = "CAST(array() AS array<double>) AS probabilities"
        return expr(
            f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, {empty_probabilities})"
        )
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_languages(texts: pa.Array) -> pa.Array:
        languages = broadcast_model.value.languages
        network = broadcast_model.value.network
        probabilities = network.pooled_probabilities(texts)
        if min_known_pair_ratio:
            known_pair_ratios = byte_pairs.known_pair_ratio(
                texts, broadcast_model.value.known_pairs
            )
            probabilities[known_pair_ratios < min_known_pair_ratio] = 0
        scores = probabilities.max(axis=1)
        label_indices = np.where(
            scores > 0, probabilities.argmax(axis=1), len(languages)
        )
        probability_lists = pa.FixedSizeListArray.from_arrays(
            probabilities.ravel(), len(languages)
        )
        labels = pa.array([*languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, scores, probability_lists.cast(pa.list_(pa.float64()))],
            ["lang_pred", "score", "probabilities"],
        )

    predict_udf = text_udf(
        predict_languages, "lang_pred string, score double, probabilities array<double>"
    )
    return predict_udf(when(_has_letter(text_or_empty()), text_or_empty()))
