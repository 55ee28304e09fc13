"""Queries for sentence and word splitting, tokenization and detokenization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, size

from tokenloom.functions.arrays import format_ids
from tokenloom.functions.tokenizer import encode_words
from tokenloom.functions.vectors import token_to_label
from tokenloom.operators import sentences
from tokenloom.operators.decoding import decode_sequences
from tokenloom.operators.encoding import encode_documents
from tokenloom.operators.token_runs import encode_sentences, split_words
from tokenloom.operators.windows import sliding_windows
from tokenloom.runtime import deduplicate_and_repartition, repartition_if_few_files
from tokenloom.settings import DEFAULT_FORMAT
from tokenloom.sources.tables import read_table

VOCABULARY = DEFAULT_FORMAT.vocabulary


def line_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document's lines so that sentences can span line breaks."""
    return sentences.join_document_lines(_read_documents(spark, data_dir))


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each corpus file into numbered sentences."""
    return sentences.split_sentences(read_table(spark, data_dir, "corpus_lines")).drop(
        "is_closed"
    )


def word_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sentence into the words passed to the training tokenizer."""
    return split_words(read_table(spark, data_dir, "corpus_lines"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each corpus sentence word by word, as in training."""
    return encode_sentences(read_table(spark, data_dir, "corpus_lines")).select(
        *sentences.SENTENCE_KEYS,
        "n_words",
        size("tokens").alias("n_tokens"),
        format_ids("tokens").alias("token_ids"),
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document as a single string, as in generation."""
    return encode_documents(
        _read_documents(spark, data_dir), ["doc_id"], VOCABULARY
    ).select(
        "doc_id",
        array_size("tokens").alias("n_tokens"),
        format_ids("tokens").alias("token_ids"),
    )


def detokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each token sequence to text, both as a whole and token by token."""
    sequences = deduplicate_and_repartition(
        read_table(spark, data_dir, "token_sequences"), "seq_id"
    )
    return decode_sequences(sequences, ["seq_id"], VOCABULARY)


def next_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each context window in the documents with its next token and that token's label."""
    encoded = sentences.split_documents(_read_documents(spark, data_dir)).withColumn(
        "tokens", encode_words(col("sentence"), VOCABULARY)
    )
    label = token_to_label(col("target"), DEFAULT_FORMAT.class_count)
    windows = sliding_windows(encoded, ["doc_id", "sent_idx"])
    return windows.withColumns({"context": format_ids("context"), "label": label})


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(read_table(spark, data_dir, "documents"), "doc_id")
