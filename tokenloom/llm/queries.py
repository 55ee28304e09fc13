"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a full table.

``data_dir`` contains the Parquet tables ``documents(doc_id, text, lang)``,
``pages(page_id, url, html)``, ``benchmark(item_id, text)`` and ``labels(doc_id, quality, toxic)``.
Large outputs, such as token ids, are reported as counts and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from tokenloom.llm.bpe import round_trip
from tokenloom.llm.chosen_path import SimilaritySettings
from tokenloom.llm.decontamination import find_contamination
from tokenloom.llm.exact_dedup import mark_duplicates
from tokenloom.llm.filter_audit import (
    DOCUMENT_FILTERS,
    audit_filters,
    evaluate_document_filters,
)
from tokenloom.llm.html_extraction import extract_main_text
from tokenloom.llm.jaccard_join import JoinSettings, find_similar_groups
from tokenloom.llm.language_id import fit_language_model, identify_languages
from tokenloom.llm.licenses import scan_licenses
from tokenloom.llm.near_dedup import mark_near_duplicates
from tokenloom.llm.token_alignment import align_tokens, score_links
from tokenloom.llm.token_store import read_token_store, write_token_store
from tokenloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import (
    estimate_size_bytes,
    create_scratch_path,
    repartition_if_few_files,
)
from tokenloom.sources.tables import get_table_path

EOS_ID = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Above this size, even a single Parquet file has enough row groups to keep many cores busy.
_REPARTITION_THRESHOLD_BYTES = 2**30


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def repartition_if_small(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small table with few files, whose scan would otherwise leave cores idle."""
    if estimate_size_bytes(documents) > _REPARTITION_THRESHOLD_BYTES:
        return documents
    return repartition_if_few_files(documents, key)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the id of the retained copy and the duplicate group's size."""
    return mark_duplicates(read(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    documents = repartition_if_small(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(documents, read(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted_df = extract_main_text(
        repartition_if_small(read(spark, data_dir, "pages"), "page_id")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold_index(5) == 0
    model = fit_toxicity_model(
        documents, read(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(repartition_if_small(documents), model).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% similarity of three-word shingles."""
    documents = repartition_if_small(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return mark_near_duplicates(
        documents, SimilaritySettings(shingle_words=3, threshold=0.85)
    )


def token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as plane files, then read back each one's position and checksum."""
    location = create_scratch_path(spark, "token-store")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_store(
        read(spark, data_dir, "documents"), location, tokenizer_path, EOS_ID
    )
    stored_df = read_token_store(spark, location, packed=True)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the known sentences that matched."""
    documents = repartition_if_small(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scan_licenses(documents).selectExpr(
        "doc_id",
        "license",
        "category",
        "array_join(licenses, ',') AS licenses",
        "array_join(sentence_ids, ',') AS sentence_ids",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with 25% of documents held out."""
    documents = read(spark, data_dir, "documents")
    held_out = _fold_index(4) == 2
    model = fit_language_model(documents.filter(~held_out))
    predictions_df = identify_languages(
        repartition_if_small(documents.select("doc_id", "text")), model
    )
    return predictions_df.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_round_trip_digests(
        read(spark, data_dir, "documents"), tokenizer_dir
    ).drop("packed_ids")


def encode_with_round_trip_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``bpe_round_trip`` columns and ``packed_ids`` for any ``(doc_id, text)`` table."""
    texts = repartition_if_small(documents.select("doc_id", "text"))
    return round_trip(texts, vocabulary_path(RANK_FILE, tokenizer_dir)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using an exact join at 90% Jaccard similarity of three-word shingles."""
    documents = read(spark, data_dir, "documents")
    return find_similar_groups(documents, JoinSettings(shingle_words=3, threshold=0.9))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what the five document filters (A to E) remove in every ordering.

    A null language is treated as an empty string. A document counts as good or toxic if any of its
    labels marks it as such.
    """
    documents = repartition_if_small(
        read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    label_aggs = expr("any(quality = 1) AS is_good"), expr("any(toxic = 1) AS is_toxic")
    labels = Lookup(
        read(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs), "doc_id"
    )
    filter_results_df = evaluate_document_filters(documents, keep=["lang"])
    return audit_filters(
        labels.join(filter_results_df, "doc_id", ["lang", *DOCUMENT_FILTERS]),
        dict(zip("ABCDE", map(col, DOCUMENT_FILTERS), strict=True)),
        part=expr("nvl(string(lang), '')"),
        losses={"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score links by frequency."""
    documents = repartition_if_small(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokenizer_paths = (
        vocabulary_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)
    )
    aligned_df = align_tokens(documents, *tokenizer_paths, details=["groups", "links"])
    hashed_df = aligned_df.withColumn(
        "groups", expr("if(n_groups = 0, '', sha2(groups, 256))")
    )
    return score_links(hashed_df).selectExpr(
        "* EXCEPT (groups)", "groups AS groups_sha256"
    )


def _fold_index(count: int) -> Column:
    """Return a document's fold. Null ids yield null and are neither held out nor trained on."""
    return crc32(col("doc_id").cast("string")) % count
