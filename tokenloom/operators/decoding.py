"""Decode token ids to text by joining against a vocabulary lookup table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tokenloom.functions.tokenizer import Vocabulary, load_vocabulary, token_pieces
from tokenloom.operators.lookup import Lookup


def build_vocabulary_lookup(spark: SparkSession, vocabulary: Vocabulary) -> Lookup:
    """Build a ``(token_id, token_bytes, piece)`` lookup covering every id.

    A piece is a single token's bytes decoded as UTF-8.
    """
    pieces = token_pieces(vocabulary)
    token_ids = range(len(pieces))
    table = pa.table(
        {
            "token_id": pa.array(token_ids, pa.int32()),
            "token_bytes": load_vocabulary(vocabulary).decode_tokens_bytes(token_ids),
            "piece": pieces,
        }
    )
    row_bytes = table.nbytes // len(token_ids)
    return Lookup.sized(
        spark.createDataFrame(table), "token_id", len(token_ids), row_bytes
    )


def with_pieces(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``piece`` after the unique ``token_id`` column; null for ids outside the vocabulary."""
    lookup = build_vocabulary_lookup(tokens.sparkSession, vocabulary)
    joined = lookup.join(tokens, "token_id", ["token_id"])
    return joined.select("token_id", "piece", *tokens.drop("token_id").columns)


def decode_sequences(
    sequences: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Decode ``(*keys, tokens)`` into ``(*keys, whole_text, spaced_text, n_unknown)``.

    ``whole_text`` concatenates the bytes before decoding, which preserves characters split across
    tokens. ``spaced_text`` decodes each id separately and joins the pieces with spaces, as
    generation does. Invalid UTF-8 becomes U+FFFD. Null ids and ids outside the vocabulary are
    skipped and counted in ``n_unknown``, and a null array yields nulls. Input that is already
    partitioned by ``keys`` is not shuffled.
    """
    exploded = sequences.selectExpr(
        *keys,
        "array_size(tokens) AS n_ids",
        "posexplode_outer(tokens) AS (place, token_id)",
    )
    joined = build_vocabulary_lookup(sequences.sparkSession, vocabulary).join(
        exploded, "token_id", keys
    )
    token_struct = "if(piece IS NULL, NULL, struct(place, token_bytes, piece))"
    sorted_tokens = expr(f"sort_array(collect_list({token_struct})) AS found")
    aggregated = joined.groupBy(*keys, "n_ids").agg(sorted_tokens)
    return aggregated.withColumn("found", expr("nvl2(n_ids, found, NULL)")).selectExpr(
        *keys,
        "make_valid_utf8(array_join(CAST(found.token_bytes AS array<string>), '')) AS whole_text",
        "array_join(found.piece, ' ') AS spaced_text",
        "n_ids - array_size(found) AS n_unknown",
    )
