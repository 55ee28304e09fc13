"""Exact statistics of an encoded corpus, for choosing model shapes and assessing embeddings.

``runs`` is the output of ``token_runs.encode_corpus``; ``windows`` has ``context`` and ``target``.
Partial aggregation reduces hot tokens and hot files to one row per task.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tokenloom.functions.tokenizer import vocabulary_of
from tokenloom.functions.vectors import token_to_label
from tokenloom.operators.decoding import with_pieces
from tokenloom.operators.embeddings import Embeddings
from tokenloom.operators.token_runs import (
    WINDOW_KEYS,
    explode_run_tokens,
    sentence_length,
)
from tokenloom.runtime import materialize, create_local_df
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat


def window_yield(
    lines: DataFrame, runs: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count the lines, sentences, words, tokens and resulting examples per file."""
    line_counts = lines.groupBy("file_id").agg(
        expr("count(DISTINCT line_no) AS n_lines")
    )
    totals = (
        runs.withColumn("length", sentence_length())
        .groupBy("file_id")
        .agg(
            expr("count(length) AS n_sentences"),
            expr(f"count_if(length <= {fmt.window}) AS n_short"),
            expr("sum(n_words) AS n_words"),
            expr("sum(length) AS n_tokens"),
            expr(f"sum(greatest(length - {fmt.window}, 0)) AS n_examples"),
            expr("max(length) AS longest_sentence"),
        )
    )
    return line_counts.join(totals, "file_id", "left").fillna(0)


def token_frequencies(
    runs: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return each token's text, total count, count as a target, file count and corpus share."""
    counts = materialize(
        explode_run_tokens(runs)
        .groupBy("token_id")
        .agg(
            expr("count(*) AS n_occurrences"),
            expr(f"count_if(token_idx >= {fmt.window}) AS n_as_target"),
            expr("count(DISTINCT file_id) AS n_files"),
        ),
        "token-counts",
    )
    total = counts.selectExpr("sum(n_occurrences)").scalar()
    return with_pieces(counts, vocabulary_of(fmt)).select(
        "token_id",
        "piece",
        "n_occurrences",
        "n_as_target",
        "n_files",
        (col("n_occurrences") / total).alias("share"),
    )


def embedding_coverage(windows: DataFrame, embeddings: Embeddings) -> DataFrame:
    """Report embedding coverage of contexts, slots and distinct ids for each file with windows."""
    # Each window yields one row per missing id, or a single row if none are missing.
    # Only its first row counts toward the number of examples.
    missing_ids = embeddings.features(windows, WINDOW_KEYS, "none").selectExpr(
        "file_id", "posexplode_outer(missing_ids) AS (place, token_id)"
    )
    totals = missing_ids.groupBy("file_id").agg(
        expr("count_if(coalesce(place, 0) = 0) AS n_examples"),
        expr("count_if(token_id IS NULL) AS n_complete"),
        expr("count(token_id) AS n_missing_slots"),
        expr("count(DISTINCT token_id) AS n_missing_ids"),
    )
    total_slots = f"{embeddings.fmt.window} * n_examples"
    return totals.selectExpr("*", f"1 - n_missing_slots / ({total_slots}) AS coverage")


def label_collisions(
    windows: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the labels that multiple targets map to, each with its most frequent target."""
    return (
        windows.groupBy("target")
        .agg(expr("count(*) AS n"))
        .groupBy(token_to_label(col("target"), fmt.class_count).alias("label"))
        .agg(
            expr("int(count(*)) AS n_targets"),
            expr("sum(n) AS n_examples"),
            expr(f"sum(if(target >= {fmt.class_count}, n, 0)) AS n_folded"),
            expr("max_by(target, struct(n, -target)) AS top_target"),
            expr("max(n) / sum(n) AS top_share"),
        )
        .filter("n_targets > 1")
    )


def shape_sweep(
    runs: DataFrame, window_sizes: Sequence[int], class_counts: Sequence[int]
) -> DataFrame:
    """Compute the training set size for every combination of window size and class count.

    All combinations are derived from one histogram of tokens by sentence position, whose size is
    bounded by the vocabulary. This works because a sentence is longer than ``n`` if and only if it
    has a token at index ``n``.
    """
    shapes = list(product(window_sizes, class_counts))
    position = expr(f"least(token_idx, {max(window_sizes) + 1}) AS place")
    histogram = (
        explode_run_tokens(runs)
        .groupBy("token_id", position)
        .agg(expr("count(*) AS n"))
    )
    # A zero-count placeholder ensures that every shape gets a row even if the corpus is empty.
    placeholder = create_local_df(
        runs.sparkSession, [{"n": 0}], "token_id int, place int, n long"
    )
    shapes_expr = (
        f"inline(array({', '.join(map(str, shapes))})) AS (window_size, class_count)"
    )
    is_target = "place >= window_size"
    return (
        histogram.unionByName(placeholder)
        .selectExpr("*", shapes_expr)
        .groupBy("window_size", "class_count")
        .agg(
            expr(f"sum(if({is_target}, n, 0)) AS n_examples"),
            expr("sum(if(place = window_size, n, 0)) AS n_sentences_used"),
            expr(
                "sum(if(place = 0, n, 0) - if(place = window_size, n, 0)) AS n_sentences_lost"
            ),
            expr(f"sum(if({is_target} AND token_id >= class_count, n, 0)) AS n_folded"),
            expr(
                f"count(DISTINCT if({is_target}, token_id % class_count, NULL)) AS n_labels"
            ),
        )
    )


def accuracy_ceiling(
    windows: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Compute the upper bound on training accuracy given the last 0, 1, ... context ids.

    The bound is the accuracy of always predicting each context's most frequent label.
    """
    label = token_to_label(col("target"), fmt.class_count).alias("label")
    lengths = windows.sparkSession.range(fmt.window + 1).selectExpr(
        "int(id) AS context_length"
    )
    suffix = (
        f"slice(context, {fmt.window + 1} - context_length, context_length) AS suffix"
    )
    totals = (
        windows.selectExpr("*", f"explode(sequence(0, {fmt.window})) AS context_length")
        .groupBy("context_length", expr(suffix), label)
        .agg(expr("count(*) AS n"))
        .groupBy("context_length", "suffix")
        .agg(
            expr("sum(n) AS n"), expr("count(*) AS n_labels"), expr("max(n) AS n_best")
        )
        .groupBy("context_length")
        .agg(
            expr("sum(n) AS n_examples"),
            expr("count(*) AS n_contexts"),
            expr("count_if(n_labels > 1) AS n_ambiguous"),
            expr("sum(n_best) AS n_best"),
        )
    )
    totals_by_length = lengths.join(totals, "context_length", "left").fillna(0)
    return totals_by_length.selectExpr(
        "*", "try_divide(n_best, n_examples) AS best_accuracy"
    )
