"""Column functions that run inference on a features column with a broadcast model.

Ties are broken by the lowest class id, and null features return null.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tokenloom.functions.tokenizer import require_tokens, token_pieces, vocabulary_of
from tokenloom.model.network import Model
from tokenloom.model.scorer import Scorer, log_sum_exp
from tokenloom.runtime import make_arrow_udf
from tokenloom.settings import require_at_least

SCORES_SCHEMA = "prediction int, top_probability double, log_probability double"


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def to_list_array(values: np.ndarray | pa.Array, width: int) -> pa.ListArray:
    """Convert flat values to Arrow lists of length ``width``."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def apply_to_non_null(
    compute: Callable[..., pa.Array], width: int, *columns: pa.Array
) -> pa.Array:
    """Apply ``compute(features, *other_columns)``, returning null for rows with null features."""
    non_null = columns[0].is_valid().to_numpy(zero_copy_only=False)
    if not non_null.all():
        columns = [column.filter(non_null) for column in columns]
    results = compute(to_matrix(columns[0], width), *map(np.asarray, columns[1:]))
    return results.take(pa.array(non_null.cumsum() - 1, mask=~non_null))


def score(features: Column | str, label: Column | str, model: Model) -> Column:
    """Score each row as ``struct(prediction, top_probability, log_probability)``.

    ``log_probability`` is the log probability of ``label``.
    """
    return _model_udf(model, score_rows, SCORES_SCHEMA)(features, label)


def score_rows(
    scorer: Scorer, inputs: np.ndarray, labels: np.ndarray, window: int | None = None
) -> pa.Array:
    """Compute ``score`` within a task. If ``window`` is set, rows are contexts of that many tokens."""
    top = scorer.rank_contexts(inputs, window) if window else scorer.rank(inputs)
    log_probability = scorer.class_logits(inputs, labels) - top.normalizer
    return pa.StructArray.from_arrays(
        [top.classes.ravel(), top.probabilities.ravel(), log_probability],
        ["prediction", "top_probability", "log_probability"],
    )


def predict(features: Column | str, model: Model) -> Column:
    """Return the most likely class. Skips the softmax, so it is much cheaper than ``score``."""

    def compute(scorer: Scorer, inputs: np.ndarray) -> pa.Array:
        return pa.array(scorer.rank(inputs, normalize=False).classes.ravel())

    return _model_udf(model, compute, "int")(features)


def label_rank(features: Column | str, label: Column | str, model: Model) -> Column:
    """Return the label's 1-based rank among the classes, by descending probability."""

    def compute(scorer: Scorer, inputs: np.ndarray, labels: np.ndarray) -> pa.Array:
        ranks = (
            1
            + np.count_nonzero(row[:idx] >= row[idx])
            + np.count_nonzero(row[idx:] > row[idx])
            for rows, logits in scorer.logit_chunks(inputs)
            for row, idx in zip(logits, labels[rows].tolist())
        )
        return pa.array(ranks, pa.int32())

    return _model_udf(model, compute, "int")(features, label)


def top_tokens(features: Column | str, model: Model, count: int) -> Column:
    """Return the top ``count`` classes as ``struct(token_id, piece, probability)``, best first."""
    require_at_least(1, count=count)
    vocabulary, count = vocabulary_of(model.fmt), min(count, model.shape.class_count)
    require_tokens(vocabulary, model.shape.class_count)

    def compute(scorer: Scorer, inputs: np.ndarray) -> pa.Array:
        top = scorer.rank(inputs, count)
        pieces = token_pieces(vocabulary)
        token_ids = top.classes.ravel()
        texts = pa.array(
            [pieces[token_id] for token_id in token_ids.tolist()], pa.string()
        )
        entries = pa.StructArray.from_arrays(
            [token_ids, texts, top.probabilities.ravel()],
            ["token_id", "piece", "probability"],
        )
        return to_list_array(entries, count)

    return_type = "array<struct<token_id int, piece string, probability double>>"
    return _model_udf(model, compute, return_type)(features)


def class_probabilities(features: Column | str, model: Model) -> Column:
    """Return the full probability distribution over the classes.

    At 10,000 classes a row is 80 KB, so lower ``spark.sql.execution.arrow.maxRecordsPerBatch``.
    """
    class_count = model.shape.class_count

    def compute(scorer: Scorer, inputs: np.ndarray) -> pa.Array:
        probabilities = np.empty((len(inputs), class_count))
        for rows, logits in scorer.logit_chunks(inputs):
            probabilities[rows] = np.exp(logits - log_sum_exp(logits)[:, None])
        return to_list_array(probabilities.ravel(), class_count)

    return _model_udf(model, compute, "array<double>")(features)


def _model_udf(
    model: Model, compute: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``compute(scorer, features, *other_columns)`` per batch."""
    broadcast_scorer = SparkSession.active().sparkContext.broadcast(Scorer(model))
    input_size = model.shape.input_size

    def apply_model(*columns: pa.Array) -> pa.Array:
        return apply_to_non_null(
            partial(compute, broadcast_scorer.value), input_size, *columns
        )

    return make_arrow_udf(apply_model, return_type)
