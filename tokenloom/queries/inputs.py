"""Shared helpers for reading and preparing query inputs from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tokenloom.model.network import Model
from tokenloom.operators.embeddings import Embeddings
from tokenloom.operators.examples import is_valid, valid_examples
from tokenloom.operators.token_runs import encode_corpus
from tokenloom.operators.windows import sliding_windows, valid_sequences
from tokenloom.runtime import deduplicate_and_repartition
from tokenloom.settings import DEFAULT_FORMAT, ExampleFormat
from tokenloom.sources.models import load_model
from tokenloom.sources.tables import read_table

CURRENT_MODEL = "current"
SEQUENCE_WINDOW_KEYS = ["seq_id", "pos"]


def read_embeddings(
    spark: SparkSession, data_dir: str, fmt: ExampleFormat = DEFAULT_FORMAT
) -> Embeddings:
    return Embeddings.from_lines(read_table(spark, data_dir, "embedding_lines"), fmt)


def read_corpus_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_corpus(read_table(spark, data_dir, "corpus_lines"))


def read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_sequences(read_table(spark, data_dir, "token_sequences"))


def read_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_windows(read_sequences(spark, data_dir), ["seq_id"])


def read_valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_examples(read_table(spark, data_dir, "stored_examples"))


def read_examples_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "stored_examples")
    return deduplicate_and_repartition(raw_df.filter(is_valid()), "example_id")


def read_current_model(
    spark: SparkSession, data_dir: str, with_optimizer: bool = False
) -> Model:
    return load_model(spark, data_dir, CURRENT_MODEL, with_optimizer)
