"""Queries for profiling a corpus before building a training set from it."""

from pyspark.sql import DataFrame, SparkSession

from tokenloom.operators import corpus_stats, estimates
from tokenloom.operators.token_runs import encode_corpus, explode_run_windows
from tokenloom.queries.inputs import read_corpus_runs, read_embeddings
from tokenloom.sources.tables import read_table

SWEEP_WINDOW_SIZES = (3, 5, 8, 16, 32)
SWEEP_CLASS_COUNTS = (1_000, 10_000, 30_000)
LENGTH_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
FREQUENT_CONTEXT_MIN_SUPPORT = 0.0002


def corpus_window_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file, how much text yields examples and how many sentences are too short."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return corpus_stats.window_yield(lines, encode_corpus(lines))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's total occurrences, occurrences as a target, and distinct files."""
    return corpus_stats.token_frequencies(read_corpus_runs(spark, data_dir))


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contexts per file that need fill vectors for out-of-vocabulary tokens."""
    windows = explode_run_windows(read_corpus_runs(spark, data_dir))
    return corpus_stats.embedding_coverage(
        windows, read_embeddings(spark, data_dir).for_text()
    )


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the class labels that multiple distinct corpus tokens map to."""
    return corpus_stats.label_collisions(
        explode_run_windows(read_corpus_runs(spark, data_dir))
    )


def shape_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set size for several context lengths and class counts."""
    runs = read_corpus_runs(spark, data_dir)
    return corpus_stats.shape_sweep(runs, SWEEP_WINDOW_SIZES, SWEEP_CLASS_COUNTS)


def approx_distinct_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contexts and context-target pairs per context length."""
    return estimates.estimate_distinct_contexts(
        explode_run_windows(read_corpus_runs(spark, data_dir))
    )


def approx_sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sentence length in tokens."""
    runs = read_corpus_runs(spark, data_dir)
    return estimates.sentence_length_percentiles(runs, LENGTH_PERCENTILES)


def approx_frequent_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent training contexts with approximate counts."""
    windows = explode_run_windows(read_corpus_runs(spark, data_dir))
    return estimates.estimate_frequent_contexts(windows, FREQUENT_CONTEXT_MIN_SUPPORT)
