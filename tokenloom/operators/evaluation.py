"""Model evaluation metrics over valid ``(features, label)`` examples.

Each metric takes one scoring pass, with partial aggregation down to at most one row per class or
class pair before any shuffle. The caller is responsible for partitioning the examples.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftleft, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from tokenloom.functions import scoring
from tokenloom.model.network import Model, logit_gradient, append_bias_column
from tokenloom.model.scorer import Scorer
from tokenloom.operators.embeddings import Embeddings
from tokenloom.operators.vector_sum import Vectors, tree_sum_vectors
from tokenloom.runtime import Batches, map_batches, create_local_df, get_num_partitions

CONTEXT_BATCH_BYTES = 40 * 2**20


def score_examples(examples: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with ``prediction``, ``top_probability`` and ``log_probability``."""
    scored = examples.withColumn("_score", scoring.score("features", "label", model))
    return scored.select("*", "_score.*").drop("features", "_score")


def score_windows(
    windows: DataFrame, keys: Sequence[str], model: Model, embeddings: Embeddings
) -> DataFrame:
    """Score ``(*keys, context, target)`` like ``score_examples``, without materializing examples.

    Larger corpora have more duplicate contexts, and each distinct context is scored once per batch.
    Contexts in a batch also share computation for common tokens and prefixes. Batches are therefore
    large, and rows are repartitioned by context prefix before the ids are expanded into features.
    Adaptive query execution splits the partitions of skewed prefixes.
    """
    embeddings.require_format(model.fmt)
    broadcast_scorer = windows.sparkSession.sparkContext.broadcast(Scorer(model))
    fmt = model.fmt
    prefix_length = max(fmt.window // 2, 1)
    keyed_windows = windows.withColumn(
        "_lead", F.hash(F.slice("context", 1, prefix_length))
    )
    examples = embeddings.examples(keyed_windows.hint("rebalance", "_lead"), keys)
    prefix_hash = xxhash64(F.slice("features", 1, prefix_length * fmt.embedding_width))
    sort_key = shiftleft(prefix_hash, 32).bitwiseOR(
        shiftrightunsigned(xxhash64("features"), 32)
    )
    schema = StructType(
        [*examples.drop("features").schema, *StructType.fromDDL(scoring.SCORES_SCHEMA)]
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches, CONTEXT_BATCH_BYTES):
            score_fn = partial(
                scoring.score_rows, broadcast_scorer.value, window=fmt.window
            )
            columns = batch["features"], batch["label"]
            scores = scoring.apply_to_non_null(score_fn, fmt.input_size, *columns)
            passthrough = batch.drop_columns("features")
            yield pa.record_batch(
                [*passthrough.columns, *scores.flatten()], schema.names
            )

    return map_batches(examples.sortWithinPartitions(sort_key), score_batches, schema)


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Concatenate batches so that each, except possibly the last, has at least ``min_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def metric_aggregates() -> list[Column]:
    """Return the ``n_examples``, ``n_correct``, ``accuracy`` and ``loss`` aggregates for scores."""
    return [
        expr("count(prediction) AS n_examples"),
        expr("count_if(prediction = label) AS n_correct"),
        expr("avg(double(prediction = label)) AS accuracy"),
        expr("avg(-log_probability) AS loss"),
    ]


def class_metrics(examples: DataFrame, model: Model) -> DataFrame:
    """Compute counts, precision, recall, F1 and loss for each labeled or predicted class."""
    unpivot_expr = """stack(2,
        label, 1, 0, int(label = prediction), -log_probability,
        prediction, 0, 1, 0, NULL
    ) AS (class_no, labelled, predicted, correct, loss)"""
    totals = (
        score_examples(examples, model)
        .selectExpr(unpivot_expr)
        .groupBy("class_no")
        .agg(
            expr("sum(labelled) AS n_labelled"),
            expr("sum(predicted) AS n_predicted"),
            expr("sum(correct) AS n_correct"),
            expr("avg(loss) AS loss"),
        )
    )
    return totals.selectExpr(
        "* EXCEPT (loss)",
        "try_divide(n_correct, n_predicted) AS class_precision",
        "try_divide(n_correct, n_labelled) AS class_recall",
        "2 * n_correct / (n_labelled + n_predicted) AS class_f1",
        "loss",
    )


def evaluate(examples: DataFrame, model: Model) -> DataFrame:
    """Return one row with the loss, accuracy, and macro-averaged precision, recall and F1.

    Each macro average excludes the classes for which that metric is undefined.
    """
    return class_metrics(examples, model).selectExpr(
        "coalesce(sum(n_labelled), 0) AS n_examples",
        "sum(loss * n_labelled) / sum(n_labelled) AS loss",
        "sum(n_correct) / sum(n_labelled) AS accuracy",
        "avg(class_precision) AS macro_precision",
        "avg(class_recall) AS macro_recall",
        "avg(class_f1) AS macro_f1",
    )


def confusion_counts(examples: DataFrame, model: Model) -> DataFrame:
    """Return the nonzero cells of the confusion matrix as ``(label, prediction, n_examples)``."""
    predictions = examples.select(
        "label", scoring.predict("features", model).alias("prediction")
    )
    return predictions.groupBy("label", "prediction").agg(
        expr("count(*) AS n_examples")
    )


def top_k_accuracy(
    examples: DataFrame, model: Model, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute how often the label is among the top ``k`` classes, for each ``k`` in ``cutoffs``."""
    hit_exprs = ", ".join(
        f"named_struct('k', {k}, 'n_hits', count_if(place <= {k}))" for k in cutoffs
    )
    return (
        examples.select(scoring.label_rank("features", "label", model).alias("place"))
        .selectExpr("count(*) AS n_examples", f"array({hit_exprs}) AS hits")
        .selectExpr("n_examples", "inline(hits)")
        .selectExpr(
            "k", "n_examples", "n_hits", "try_divide(n_hits, n_examples) AS accuracy"
        )
    )


def compare_models(examples: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row counting the examples by which of two named models predicts them correctly."""
    (first_name, first_model), (second_name, second_model) = models.items()
    return (
        examples.select(
            "label",
            scoring.score("features", "label", first_model).alias("a"),
            scoring.score("features", "label", second_model).alias("b"),
        )
        .selectExpr(
            "*", "a.prediction = label AS a_right", "b.prediction = label AS b_right"
        )
        .agg(
            expr("count(*) AS n_examples"),
            expr("count_if(a.prediction = b.prediction) AS n_agree"),
            expr("count_if(a_right AND b_right) AS both_right"),
            expr("count_if(a_right AND NOT b_right)").alias(f"only_{first_name}_right"),
            expr("count_if(b_right AND NOT a_right)").alias(
                f"only_{second_name}_right"
            ),
            expr("count_if(NOT a_right AND NOT b_right) AS both_wrong"),
            expr("avg(-a.log_probability)").alias(f"{first_name}_loss"),
            expr("avg(-b.log_probability)").alias(f"{second_name}_loss"),
        )
    )


def mean_gradient(examples: DataFrame, model: Model) -> np.ndarray | None:
    """Return the gradient of the mean loss as a flat vector, or ``None`` if there are no examples.

    Both layers are linear, so the full gradient can be derived from one matrix: the sum over all
    examples of the outer product of input and logit error. Only that matrix needs to be aggregated
    across tasks.
    """
    shape, spark = model.shape, examples.sparkSession
    broadcast_scorer = spark.sparkContext.broadcast(Scorer(model))

    def compute_partial_sums(batches: Batches) -> Vectors:
        total = np.zeros((shape.input_size + 1, shape.class_count))
        count = np.zeros(1)
        for batch in batches:
            features = scoring.to_matrix(batch["features"], shape.input_size)
            labels = batch["label"].to_numpy()
            count += len(labels)
            for rows, errors in broadcast_scorer.value.logit_chunks(features):
                logit_gradient(errors, labels[rows])
                total += append_bias_column(features[rows]).T @ errors
        return {"total": total.ravel(), "count": count} if count[0] else {}

    sums = tree_sum_vectors(
        examples.select("features", "label"),
        compute_partial_sums,
        get_num_partitions(spark),
    )
    if not sums:
        return None
    mean = sums["total"].reshape(-1, shape.class_count) / sums["count"]
    hidden, output = shape.layers(model.weights)
    return np.concatenate([mean @ output[:-1].T, hidden.T @ mean, mean[-1]], axis=None)


def gradient_summary(examples: DataFrame, model: Model) -> DataFrame:
    """Return the gradient magnitude and the weight-gradient dot product per weight matrix row."""
    gradient = mean_gradient(examples, model)
    rows = []
    if gradient is not None:
        split_offsets = model.shape.row_offsets()[1:-1]
        rows = [
            {
                "tensor": tensor,
                "row_idx": row_idx,
                "gradient_norm": np.linalg.norm(row_gradient),
                "max_abs_gradient": np.abs(row_gradient).max(),
                "weight_slope": weights @ row_gradient,
            }
            for (tensor, row_idx, _), row_gradient, weights in zip(
                model.shape.rows(),
                np.split(gradient, split_offsets),
                np.split(model.weights, split_offsets),
            )
        ]
    schema = (
        "tensor string, row_idx int, gradient_norm double, max_abs_gradient double, "
        "weight_slope double"
    )
    return create_local_df(examples.sparkSession, rows, schema)
