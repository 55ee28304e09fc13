"""Encode documents as token ids, splitting very long ones across tasks to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, regexp_extract_all

from tokenloom.functions.tokenizer import encode_text
from tokenloom.runtime import repartition_by_keys

CHUNK_CHARS = 2**18


def encode_documents(
    documents: DataFrame,
    keys: Sequence[str],
    vocabulary: str,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode ``(*keys, text)`` into ``(*keys, tokens)``, treating each text as a single string.

    Short texts are encoded without a shuffle. Long texts are split at spaces that follow a
    non-whitespace character, a boundary that no token of a named vocabulary crosses. The chunks are
    encoded in parallel and their ids are concatenated in order. Null text yields null tokens.
    """
    is_long = expr(f"(octet_length(text) > {chunk_chars}) IS TRUE")
    tokens = encode_text(col("text"), vocabulary).alias("tokens")
    chunk_pattern = lit(rf"(?sU).{{1,{chunk_chars}}}+.*?(?:(?<=\S)(?= )|\z)")
    chunks = documents.filter(is_long).select(
        *keys,
        posexplode(regexp_extract_all("text", chunk_pattern, 0)).alias(
            "chunk_no", "text"
        ),
    )
    encoded_chunks = repartition_by_keys(chunks, *keys, "chunk_no").select(
        *keys, "chunk_no", tokens
    )
    concat_expr = (
        "flatten(sort_array(collect_set(struct(chunk_no, tokens))).tokens) AS tokens"
    )
    long_documents = encoded_chunks.groupBy(*keys).agg(expr(concat_expr))
    return documents.filter(~is_long).select(*keys, tokens).unionByName(long_documents)
