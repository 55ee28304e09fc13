"""Queries for evaluating a saved model on stored examples and raw text."""

from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators import evaluation
from tokenloom.operators.estimates import sample_windows
from tokenloom.operators.token_runs import (
    WINDOW_KEYS,
    encode_corpus,
    explode_run_windows,
)
from tokenloom.queries.inputs import (
    CURRENT_MODEL,
    read_corpus_runs,
    read_current_model,
    read_embeddings,
    read_examples_to_score,
)
from tokenloom.runtime import repartition_by_keys
from tokenloom.sources.models import ModelTables
from tokenloom.sources.tables import read_table

COMPARISON_MODEL = "compact"
TOP_K_CUTOFFS = (1, 5, 10, 100)
SAMPLE_SIZE = 50_000
SAMPLE_SEED = 42


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's prediction and the log-probability of its label."""
    examples = read_examples_to_score(spark, data_dir).select(
        "example_id", "features", "label"
    )
    return evaluation.score_examples(examples, read_current_model(spark, data_dir))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy, and macro-averaged precision, recall and F1."""
    model = read_current_model(spark, data_dir)
    return evaluation.evaluate(read_examples_to_score(spark, data_dir), model)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per (label, prediction) pair."""
    model = read_current_model(spark, data_dir)
    return evaluation.confusion_counts(read_examples_to_score(spark, data_dir), model)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and loss to show which tokens the model learned."""
    model = read_current_model(spark, data_dir)
    return evaluation.class_metrics(read_examples_to_score(spark, data_dir), model)


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the label is among the model's top-k predictions."""
    model = read_current_model(spark, data_dir)
    return evaluation.top_k_accuracy(
        read_examples_to_score(spark, data_dir), model, TOP_K_CUTOFFS
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with a smaller model on each example."""
    model_tables = ModelTables.read(spark, data_dir)
    models = {
        name: model_tables.load(name) for name in (CURRENT_MODEL, COMPARISON_MODEL)
    }
    return evaluation.compare_models(read_examples_to_score(spark, data_dir), models)


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loss gradient over all examples to assess each layer's convergence."""
    model = read_current_model(spark, data_dir)
    return evaluation.gradient_summary(read_examples_to_score(spark, data_dir), model)


def corpus_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, perplexity and correct predictions per file without storing the examples."""
    lines = read_table(spark, data_dir, "corpus_lines")
    scored = evaluation.score_windows(
        explode_run_windows(encode_corpus(lines)),
        WINDOW_KEYS,
        read_current_model(spark, data_dir),
        read_embeddings(spark, data_dir).for_text(),
    )
    file_metrics = scored.groupBy("file_id").agg(*evaluation.metric_aggregates())
    all_file_metrics = (
        lines.select("file_id").distinct().join(file_metrics, "file_id", "left")
    )
    return all_file_metrics.fillna(0, ["n_examples", "n_correct"]).selectExpr(
        "file_id", "n_examples", "n_correct", "loss", "exp(loss) AS perplexity"
    )


def sampled_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corpus-wide loss and accuracy from a random sample of examples."""
    sample, n_examples = sample_windows(
        read_corpus_runs(spark, data_dir), SAMPLE_SIZE, SAMPLE_SEED
    )
    embeddings = read_embeddings(spark, data_dir).for_text()
    examples = embeddings.examples(
        repartition_by_keys(sample, *WINDOW_KEYS), WINDOW_KEYS
    )
    scored = evaluation.score_examples(examples, read_current_model(spark, data_dir))
    return scored.agg(*evaluation.metric_aggregates()).selectExpr(
        f"{n_examples}L AS n_examples",
        "n_examples AS n_scored",
        "loss AS approx_loss",
        "accuracy AS approx_accuracy",
    )
