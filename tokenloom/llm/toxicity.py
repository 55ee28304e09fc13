"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are term densities for built-in and learned lexicons, the proximity of abusive terms to
second-person words, and rates of capitals, punctuation and obfuscation (see ``kernels.abuse``).
Fitting uses a bounded sample. Scoring processes every text in full and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tokenloom.llm.frames import (
    temp_column_name,
    text_or_empty,
    text_udf,
    with_struct_fields,
)
from tokenloom.llm.kernels import abuse
from tokenloom.llm.kernels.arrays import (
    list_array,
    offsets_to_parent_indices,
    slice_batches,
    is_run_start,
)
from tokenloom.llm.kernels.shingles import ShingleSets
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING, broadcast_capacity
from tokenloom.runtime import Batches, map_batches, materialize
from tokenloom.settings import require_at_least

# One fold of the sample is held out for calibration. Each other fold is one training partition.
_NUM_FOLDS = 5
_CALIBRATION_FOLD = _NUM_FOLDS - 1
# Calibration prior: the number of points on the identity line, and their total weight in texts.
# It regularizes the calibration when the held-out fold is tiny or is missing a class.
_PRIOR_POINTS, _PRIOR_WEIGHT = 21, 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Only ``base_rate`` is set if the labels were missing a class."""

    base_rate: float
    lexicon: abuse.Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    tree_count: int = 20,
    depth: int = 3,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on the ``documents(doc_id, text)`` that have a row in ``labels(doc_id, toxic)``.

    At most ``max_documents`` labeled ids are sampled by a seeded hash, and near-duplicates among
    them count once. The lexicon includes every predictive term; ``ValueError`` is raised if it is
    too large to broadcast. Null ids and labels other than 0 and 1 are dropped, and an id with both
    labels is treated as toxic.
    """
    require_at_least(1, max_documents=max_documents, tree_count=tree_count, depth=depth)
    sample = materialize(
        _sample_labeled_documents(documents, labels, max_documents, seed),
        "toxicity-sample",
    )
    is_training = col("fold") != _CALIBRATION_FOLD
    training_label = when(is_training, col("label"))
    base_rate, training_base_rate = sample.agg(
        avg("label"), avg(training_label)
    ).first()
    if not 0 < (training_base_rate or 0) < 1:
        return ToxicityModel(base_rate or 0.0)

    lexicon = _fit_lexicon(sample, base_rate)
    featurized = sample.withColumn("features", _features(sample, lexicon, col("label")))
    examples = materialize(featurized.drop("text"), "toxicity-features")
    training = examples.where(is_training).repartitionById(_CALIBRATION_FOLD, "fold")
    classifier = GBTClassifier(
        maxIter=tree_count,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=seed,
    )
    trees = classifier.fit(training.sortWithinPartitions("signature"))

    holdout = trees.transform(examples.where(~is_training))
    observed = holdout.select(vector_to_array("probability")[1], col("label"), lit(1.0))
    prior_score = col("id") / (_PRIOR_POINTS - 1)
    prior_grid = documents.sparkSession.range(_PRIOR_POINTS, numPartitions=1)
    prior = prior_grid.select(
        prior_score, prior_score, lit(_PRIOR_WEIGHT / _PRIOR_POINTS)
    )
    calibration_data = observed.union(prior).toDF("features", "label", "weight")
    # Most texts reach the same leaves. Pooling equal scores avoids hot keys and gives the same fit.
    pooled = calibration_data.groupBy("features").agg(
        expr("sum(label * weight) / sum(weight) AS label"),
        expr("sum(weight) AS weight"),
    )
    return ToxicityModel(
        base_rate, lexicon, trees, IsotonicRegression(weightCol="weight").fit(pooled)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the text is toxic, to every row.

    The score depends only on the text, which is never truncated. Null is scored as an empty text.
    A model without trees assigns its base rate to every text. Duplicate rows are each scored, empty
    input produces empty output, and an existing ``score`` column is replaced.
    """
    if model.trees is None:
        return with_struct_fields(
            documents, struct(lit(model.base_rate).alias("score"))
        )
    features_col = temp_column_name()
    probability_col = temp_column_name()
    score_col = temp_column_name()
    trees = (
        model.trees.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(probability_col)
    )
    trees.setRawPredictionCol("").setPredictionCol("")
    calibration = (
        model.calibration.copy()
        .setFeaturesCol(probability_col)
        .setPredictionCol(score_col)
    )
    calibration.setFeatureIndex(1)
    featurized = documents.withColumn(features_col, _features(documents, model.lexicon))
    scored = calibration.transform(trees.transform(featurized))
    result = with_struct_fields(scored, struct(col(score_col).alias("score")))
    return result.drop(features_col, probability_col, score_col)


def _sample_labeled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample ``signature, label, text, fold`` rows, deduplicated by MinHash signature and label."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            ShingleSets.of(texts, 3).minwise_tokens(1, seed)[:, 0], pa.int64()
        )

    parsed_labels = labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
    valid_labels = parsed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = labels_by_id.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_documents)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    signature = text_udf(compute_minhash, "long")("text")
    with_signature = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "signature", signature
    )
    deduplicated = with_signature.groupBy("signature", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated.withColumn("fold", pmod(F.hash("signature"), lit(_NUM_FOLDS)))


def _fit_lexicon(sample: DataFrame, base_rate: float) -> abuse.Lexicon:
    partial_counts = map_batches(
        sample.select("text", "label"),
        _count_terms,
        "term long, toxic long, total long",
    )
    counts = partial_counts.groupBy("term").agg(
        expr("sum(toxic) AS toxic"), expr("sum(total) AS total")
    )
    # Also keep terms that only reach a tier when leave-one-out excludes a non-toxic text.
    strength = abuse.term_strength(col("toxic"), col("total") - 1, base_rate)
    predictive_terms = counts.where(
        (col("toxic") > 1) & (strength >= abuse.STRENGTH_TIERS[0])
    )
    capacity = broadcast_capacity(sample.sparkSession)
    terms = predictive_terms.limit(capacity + 1).toArrow().sort_by("term")
    if len(terms) > capacity:
        raise ValueError(
            f"the learned lexicon is too large for {BROADCAST_LIMIT_SETTING}"
        )
    return abuse.Lexicon(*(column.to_numpy() for column in terms.columns), base_rate)


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's toxic and total document frequency for every batch slice."""
    for batch in slice_batches(batches, "text"):
        words = abuse.split_words(batch["text"])
        labels = batch["label"].to_numpy()
        parent_indices = offsets_to_parent_indices(words.offsets)
        for hashes in abuse.hash_terms(words):
            term_codes, terms = pd.factorize(hashes)
            term_doc_keys = np.sort(term_codes * len(batch) + parent_indices)
            term_codes, doc_indices = np.divmod(
                term_doc_keys[is_run_start(term_doc_keys)], len(batch)
            )
            toxic_counts = np.bincount(
                term_codes[labels[doc_indices] == 1], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "total": np.bincount(term_codes)}
            )


def _features(df: DataFrame, lexicon: abuse.Lexicon, *label_cols: Column) -> Column:
    lexicon_broadcast = df.sparkSession.sparkContext.broadcast(lexicon)

    def extract_features(texts: pa.Array, *labels: pa.Array) -> pa.Array:
        features = abuse.dense_features(
            texts, lexicon_broadcast.value, *map(np.asarray, labels)
        )
        matrix = np.column_stack(list(features.values())).astype(np.float64)
        return list_array(matrix.ravel(), np.arange(len(texts) + 1) * len(features))

    return array_to_vector(
        text_udf(extract_features, "array<double>")(text_or_empty(), *label_cols)
    )
