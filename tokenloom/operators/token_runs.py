"""Corpus tokenization that never assembles the full text of a sentence.

A file without sentence delimiters is a single sentence of unbounded length. Sentences are therefore
encoded in *runs*, one per line block that they span; nearly all have a single run. Each run stores
its offset in the sentence and the preceding token ids, which is enough to build sliding windows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    flatten,
    lit,
    size,
    struct,
    when,
)

from tokenloom.functions.arrays import last_items
from tokenloom.functions.text import has_words, words
from tokenloom.functions.tokenizer import encode_words, vocabulary_of
from tokenloom.operators.blocks import (
    BLOCK_KEYS,
    explode_pieces,
    build_line_blocks,
    with_prefix_summary,
)
from tokenloom.operators.numbering import exclusive_prefix_sum
from tokenloom.operators.sentences import SENTENCE_KEYS, build_numbered_blocks
from tokenloom.operators.windows import sliding_windows
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat

WINDOW_KEYS = [*SENTENCE_KEYS, "pos"]

Tokenizer = Callable[[Column], Column]


def encode_corpus(lines: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT) -> DataFrame:
    """Encode the sentences of ``(file_id, line_no, line_text)`` word by word.

    Returns one row per run:

    - ``file_id``, ``sent_idx``: the sentence key;
    - ``start``: the run's token offset within the sentence;
    - ``lead``: up to ``fmt.window`` token ids immediately preceding the run in its sentence;
    - ``ends_sentence``: true for the sentence's last run, which may be empty;
    - ``n_words`` and ``tokens``: the run's word count and token ids.
    """
    tokenize = partial(encode_words, vocabulary=vocabulary_of(fmt))
    return _tokenize_runs(_build_runs(lines, tokenize, fmt.window), tokenize)


def encode_sentences(
    lines: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return ``(file_id, sent_idx, n_words, tokens)`` for every sentence.

    The runs of a sentence are encoded in parallel, and only their token ids are merged.
    """
    tokenize = partial(encode_words, vocabulary=vocabulary_of(fmt))
    pieces = explode_pieces(build_numbered_blocks(lines)).filter(
        has_words(col("piece"))
    )
    runs = _tokenize_runs(
        pieces.withColumn("sent_idx", expr("carry + piece_idx")), tokenize
    )
    return runs.groupBy(*SENTENCE_KEYS).agg(
        expr("int(sum(n_words)) AS n_words"),
        expr(
            "flatten(sort_array(collect_list(struct(block, tokens))).tokens) AS tokens"
        ),
    )


def split_words(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, sent_idx, word_idx, word)`` for each word ``encode_corpus`` encodes."""
    runs = _tokenize_runs(_build_runs(lines, words, window=1), words)
    return explode_run_tokens(runs).toDF(*SENTENCE_KEYS, "word_idx", "word")


def explode_run_windows(
    runs: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Explode runs encoded with ``fmt`` into ``(file_id, sent_idx, pos, context, target)`` rows."""
    with_context = runs.withColumn("tokens", concat("lead", "tokens"))
    first_pos = expr(f"greatest(start - {fmt.window}, 0)")
    return sliding_windows(with_context, SENTENCE_KEYS, fmt.window, first_pos)


def explode_run_tokens(runs: DataFrame) -> DataFrame:
    """Explode runs into one ``(file_id, sent_idx, token_idx, token_id)`` row per token."""
    tokens = runs.selectExpr(
        *SENTENCE_KEYS, "start", "posexplode(tokens) AS (place, token_id)"
    )
    return tokens.selectExpr(*SENTENCE_KEYS, "start + place AS token_idx", "token_id")


def sentence_length() -> Column:
    """Return the sentence's token count on its last run, and null on its other runs."""
    return expr("CASE WHEN ends_sentence THEN start + size(tokens) END")


def _build_runs(lines: DataFrame, tokenize: Tokenizer, window: int) -> DataFrame:
    blocks_with_prefix = with_prefix_summary(
        build_line_blocks(lines),
        partial(_summarize_blocks, tokenize=tokenize, window=window),
        partial(_fold_preceding_summaries, window=window),
        partial(_combine_summaries, window=window),
    )
    return (
        explode_pieces(blocks_with_prefix)
        .selectExpr(
            "file_id",
            "carry.n_marks + piece_idx AS sent_idx",
            "int(if(piece_idx = 0, carry.n_open, 0)) AS start",
            "is_closed OR is_last AS ends_sentence",
            "carry.last_ids",
            "piece",
        )
        .filter(has_words(col("piece")) | expr("ends_sentence AND start > 0"))
        .select(
            *SENTENCE_KEYS,
            "start",
            "ends_sentence",
            last_items(col("last_ids"), col("start")).alias("lead"),
            "piece",
        )
    )


def _tokenize_runs(runs: DataFrame, tokenize: Tokenizer) -> DataFrame:
    piece = col("piece")
    token_cols = {"n_words": size(words(piece)), "tokens": tokenize(piece)}
    return runs.withColumns(token_cols).drop("piece")


def _summary_struct(
    n_marks: Column, n_open: Column, ids: Column, window: int
) -> Column:
    """Build a text summary: delimiter count, token count after the last delimiter, and last ids."""
    return struct(
        n_marks.alias("n_marks"),
        n_open.cast("long").alias("n_open"),
        last_items(ids, window).alias("last_ids"),
    )


def _summarize_blocks(blocks: DataFrame, tokenize: Tokenizer, window: int) -> DataFrame:
    trailing_ids = tokenize(element_at("pieces", -1))
    block_tails = blocks.select(*BLOCK_KEYS, "n_marks", trailing_ids.alias("ids"))
    summary = _summary_struct(col("n_marks"), size("ids"), col("ids"), window)
    return block_tails.select(*BLOCK_KEYS, summary.alias("summary"))


def _combine_summaries(first: Column, second: Column, window: int) -> Column:
    carryover_count = when(second["n_marks"] == 0, first["n_open"]).otherwise(0)
    return _summary_struct(
        first["n_marks"] + second["n_marks"],
        carryover_count + second["n_open"],
        concat(first["last_ids"], second["last_ids"]),
        window,
    )


def _fold_preceding_summaries(window_spec: WindowSpec, window: int) -> Column:
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    offset = exclusive_prefix_sum("summary.n_open", window_spec)
    last_delimiter_offset = F.max(when(col("summary.n_marks") > 0, offset)).over(
        preceding
    )
    # The last `window` token ids are always within the last `window` non-empty summaries.
    lagged_ids = [
        expr(f"lag(nullif(summary.last_ids, array()), {lag}) IGNORE NULLS").over(
            window_spec
        )
        for lag in range(window, 0, -1)
    ]
    return _summary_struct(
        exclusive_prefix_sum("summary.n_marks", window_spec),
        offset - coalesce(last_delimiter_offset, lit(0)),
        flatten(array_compact(array(*lagged_ids))),
        window,
    )
