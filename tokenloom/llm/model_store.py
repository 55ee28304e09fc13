"""Save and load fitted classifiers, so that later batches are all scored by the same model.

Each save is one atomic commit that replaces the previous model. If it fails, the previous model
remains readable. Nothing is pickled, so loading a model cannot execute code from it.
"""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from tokenloom.filesystem import HadoopPath
from tokenloom.llm.kernels.abuse import Lexicon
from tokenloom.llm.kernels.gru import ByteGru
from tokenloom.llm.language_id import LanguageModel
from tokenloom.llm.toxicity import ToxicityModel
from tokenloom.sources.commits import Commit, CommitLog

_ARRAYS_FILE = "arrays.npz"


def save_language_model(
    spark: SparkSession, model: LanguageModel, location: str
) -> None:
    """Save the languages, weights and byte pairs. A model with no languages is saved as empty."""
    commit_log = CommitLog(spark, location)
    with commit_log.commit(classifier="language", languages=model.languages) as commit:
        if model.network is not None:
            _write_arrays(
                spark, commit, model.network._asdict() | {"pairs": model.known_pairs}
            )


def load_language_model(spark: SparkSession, location: str) -> LanguageModel:
    """Load the latest model at ``location``. Raises ``ValueError`` unless it is a language model."""
    commit = _latest(spark, location, "language")
    if not (languages := tuple(commit.info["languages"])):
        return LanguageModel()
    arrays = _read_arrays(spark, commit)
    return LanguageModel(
        languages, ByteGru(*map(arrays.get, ByteGru._fields)), arrays["pairs"]
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, location: str
) -> None:
    """Save the base rate and, if present, the lexicon, trees and calibration model."""
    metadata = {"base_rate": model.base_rate, "has_trees": model.trees is not None}
    with CommitLog(spark, location).commit(classifier="toxicity", **metadata) as commit:
        if model.trees is not None:
            lexicon = model.lexicon
            lexicon_arrays = {
                "terms": lexicon.terms,
                "toxic": lexicon.toxic,
                "total": lexicon.total,
            }
            _write_arrays(spark, commit, lexicon_arrays)
            model.trees.save(commit.path("trees"))
            model.calibration.save(commit.path("calibration"))


def load_toxicity_model(spark: SparkSession, location: str) -> ToxicityModel:
    """Load the latest model at ``location``. Raises ``ValueError`` unless it is a toxicity model."""
    commit = _latest(spark, location, "toxicity")
    base_rate = commit.info["base_rate"]
    if not commit.info["has_trees"]:
        return ToxicityModel(base_rate)
    return ToxicityModel(
        base_rate,
        Lexicon(**_read_arrays(spark, commit), base_rate=base_rate),
        GBTClassificationModel.load(commit.path("trees")),
        IsotonicRegressionModel.load(commit.path("calibration")),
    )


def _latest(spark: SparkSession, location: str, classifier: str) -> Commit:
    commit = CommitLog(spark, location).latest()
    if not commit or commit.info.get("classifier") != classifier:
        raise ValueError(f"no {classifier} model is stored at {location}")
    return commit


def _write_arrays(
    spark: SparkSession, commit: Commit, arrays: Mapping[str, np.ndarray]
) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    HadoopPath(spark, commit.path(_ARRAYS_FILE)).write_bytes(buffer.getvalue())


def _read_arrays(spark: SparkSession, commit: Commit) -> dict[str, np.ndarray]:
    content = HadoopPath(spark, commit.path(_ARRAYS_FILE)).read_bytes()
    with np.load(io.BytesIO(content)) as arrays:
        return dict(arrays)
