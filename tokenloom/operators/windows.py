"""Context windows over token sequences: all windows for training, the last one for generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, lit, when

from tokenloom.functions.arrays import all_token_ids
from tokenloom.operators.copies import deduplicate_by_keys
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat, require_at_least


def valid_sequences(sequences: DataFrame) -> DataFrame:
    """Return the valid sequences, deduplicated by ``seq_id``.

    A sequence is invalid if ``tokens`` is null or contains a null or negative id.
    """
    return deduplicate_by_keys(sequences.filter(all_token_ids(col("tokens"))), "seq_id")


def sliding_windows(
    sequences: DataFrame,
    keys: Sequence[str],
    window: int = DEFAULT_FORMAT.window,
    first_pos: Column | int = 0,
) -> DataFrame:
    """Explode ``tokens`` into ``(*keys, pos, context, target)`` with stride 1, without a shuffle.

    A sequence of ``n`` tokens produces ``max(n - window, 0)`` rows; windows are never padded.
    ``first_pos`` is the offset of the first token when the sequence is part of a longer one.
    """
    require_at_least(1, window=window)
    context = ", ".join(f"tokens[_offset + {i}]" for i in range(window))
    return (
        sequences.filter(f"size(tokens) > {window}")
        .withColumn("_first_pos", lit(first_pos))
        .selectExpr(
            "*", f"explode(sequence(0, size(tokens) - {window + 1})) AS _offset"
        )
        .selectExpr(
            *keys,
            "_first_pos + _offset AS pos",
            f"array({context}) AS context",
            f"tokens[_offset + {window}] AS target",
        )
    )


def pad_or_truncate(tokens: Column, fmt: ExampleFormat = DEFAULT_FORMAT) -> Column:
    """Return the last ``fmt.window`` token ids, left-padded with ``fmt.pad_id`` if needed."""
    padding = array_repeat(lit(fmt.pad_id), fmt.window)
    return F.slice(concat(padding, tokens), -fmt.window, fmt.window)


def with_fixed_length_context(
    sequences: DataFrame, fmt: ExampleFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Replace ``tokens`` with a fixed-length ``context``, ``n_padded`` and ``n_dropped``.

    All three columns are null if ``tokens`` is invalid.
    """
    columns = {
        "context": pad_or_truncate(col("tokens"), fmt),
        "n_padded": F.expr(f"greatest({fmt.window} - size(tokens), 0)"),
        "n_dropped": F.expr(f"greatest(size(tokens) - {fmt.window}, 0)"),
    }
    is_valid = all_token_ids(col("tokens"))
    result = sequences.withColumns(
        {name: when(is_valid, expr) for name, expr in columns.items()}
    )
    return result.drop("tokens")
