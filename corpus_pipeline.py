"""Five-stage pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. The first four only filter ``docs`` and preserve
all of its columns, regardless of their names. All stages handle nulls, duplicate rows and empty
input, and never truncate long texts.
"""

from pyspark.sql import DataFrame, SparkSession

from tokenloom.llm.decontamination import drop_contaminated
from tokenloom.llm.exact_dedup import drop_exact_duplicates
from tokenloom.llm.language_id import fit_language_model, filter_by_language
from tokenloom.llm.near_dedup import drop_near_duplicates
from tokenloom.llm.queries import (
    encode_with_round_trip_digests,
    repartition_if_small,
    read,
)
from tokenloom.runtime import create_scratch_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages in ``docs.lang``.

    This also drops unseen scripts and encoded data. Rows with a null ``lang`` are classified like
    any other row, and long texts are scored in full.
    """
    return filter_by_language(repartition_if_small(docs), fit_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text (null as empty), keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected component.

    Texts are linked when their five-word shingle sets are at least 80% similar. Texts without
    words are always kept, and long texts are compared on all of their shingles.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which at least 5% of the words overlap with the ``benchmark`` table.

    Null and empty texts are kept. The ratio is computed over the full text, regardless of length.
    """
    return drop_contaminated(
        repartition_if_small(docs), read(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each full text (null as empty) into ``packed_ids``, little-endian 32-bit integers.

    The output also has ``doc_id``, ``n_tokens``, and digests of the token ids and the decoded text.
    """
    return encode_with_round_trip_digests(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` in order to the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and deleted once the
    next stage's output has been written. A stage's intermediate tables, such as the index and its
    copy of the texts, are deleted when the stage ends.
    """
    docs = read(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/rows")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(f"{output_dir}/rows")
        previous_dir = output_dir
    return docs
