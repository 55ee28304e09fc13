"""Synthetic documents for testing the corpus operators."""

import base64
import random
from functools import cache
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from tokenloom.llm.kernels.chunks import SPLIT_PATTERN
from tokenloom.llm.queries import RANK_FILE, vocabulary_path


def random_words(seed: int, count: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate ``count`` random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def text(seed: int, count: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(random_words(seed, count, alphabet))


EDGE_CASE_ROWS = [
    (-5, None),
    (9001, ""),
    (9002, " \t\r\n "),
    (9003, "one"),
    (9004, "Twice  the\nSAME row"),
    (9004, "Twice  the\nSAME row"),
    (9005, "an id with one text"),
    (9005, "and the same id with another"),
    (None, "a text without an id"),
    (None, None),
    (9006, "Ünïcödé 語言 and emoji 🙂, a\x00null, it's <|endoftext|> 12 345"),
    (9007, text(1, 60_000)),
    (9008, "x" * 5_000),
    (2**62, "one"),
]


def create_documents_df(spark: SparkSession, data: list[tuple]) -> DataFrame:
    return create_df(spark, data, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in [*names, "odd.name"]))


@cache
def rank_table() -> dict[bytes, int]:
    entries = map(
        bytes.split, Path(vocabulary_path(RANK_FILE)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@cache
def tiktoken_codec(pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    ranks = rank_table()
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
