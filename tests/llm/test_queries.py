"""Test the built-in corpus queries and the pipeline end to end on the input tables."""

import base64
import html
import random
import re
import struct
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, tiktoken_codec, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, create_df, rows
from tokenloom.llm import queries, queries_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NON_LATIN_TEXTS = [
    "Это обычный русский текст",
    "这是一段普通的中文",
    "هذا نص عربي عادي",
]
SHORT_EDGE_CASE_ROWS = [
    (doc_id, content and content[:9_000]) for doc_id, content in EDGE_CASE_ROWS
]


def read_input_rows(input_dir, name, *columns):
    return rows(pq.read_table(input_dir / f"{name}.parquet", columns=list(columns)))


def copy_tables_with_documents(given_dir, output_dir, extra_rows):
    """Copy the tables to ``output_dir``, appending ``(doc_id, text)`` rows to ``documents``."""
    table = pq.read_table(given_dir / "documents.parquet")
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in extra_rows]
    extra_table = pa.Table.from_pylist(records, table.schema)
    pq.write_table(
        pa.concat_tables([table, extra_table]), output_dir / "documents.parquet"
    )
    for name in ("benchmark.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(given_dir / name), output_dir / name)
    return str(output_dir)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.COPY_GROUPS_SQL),
        (queries.decontamination, queries_sql.BENCHMARK_HITS_SQL),
        (queries.near_dedup, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.jaccard_join, queries_sql.SIMILAR_GROUPS_SQL),
        (queries.filter_audit, queries_sql.FILTER_STEPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, given_dir, tmp_path, query, sql):
    input_dir = copy_tables_with_documents(given_dir, tmp_path, SHORT_EDGE_CASE_ROWS)
    assert_matches_sql(query(spark, input_dir), sql, input_dir)


def test_html_extraction_returns_article_text(spark, given_dir):
    expected = []
    for page_id, url, page in read_input_rows(
        given_dir, "pages", "page_id", "url", "html"
    ):
        article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        content = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, content, len(content)))
    assert_rows_equal(queries.html_extraction(spark, str(given_dir)), expected)


def test_toxicity_recall_and_specificity_on_held_out_set(spark, given_dir):
    # Smaller scale factors have too few held-out toxic documents to measure recall.
    input_dir = given_dir.with_name("sf0.1")
    labels = dict(read_input_rows(input_dir, "labels", "doc_id", "toxic"))
    predictions = rows(queries.toxicity(spark, str(input_dir)))
    correct = {0: [], 1: []}
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and labels.get(doc_id) is not None:
            correct[labels[doc_id]].append(predicted == labels[doc_id])
    assert len(predictions) == len(read_input_rows(input_dir, "documents", "doc_id"))
    assert sum(correct[1]) >= 0.9 * len(correct[1]) > 0 and sum(
        correct[0]
    ) >= 0.98 * len(correct[0])


def test_language_id_accuracy_on_held_out_set(spark, given_dir):
    languages = dict(read_input_rows(given_dir, "documents", "doc_id", "lang"))
    correct = []
    for doc_id, held_out, predicted, score in rows(
        queries.language_id(spark, str(given_dir))
    ):
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2) and 0 <= score <= 1
        if held_out and languages[doc_id] and predicted != "und":
            correct.append(predicted == languages[doc_id])
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_license_scan_detects_license_notices(spark, given_dir):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name
                for notice, name in license_by_notice.items()
                if notice in (content or "")
            ),
        )
        for doc_id, content in read_input_rows(given_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        queries.license_scan(spark, str(given_dir)).select("doc_id", "licenses"),
        expected,
    )


def test_token_id_digests_match_tiktoken(spark, given_dir):
    expected_store = []
    expected_round_trip = []
    offset = 0
    for doc_id, content in sorted(
        read_input_rows(given_dir, "documents", "doc_id", "text")
    ):
        ids = tiktoken_codec().encode_ordinary(content or "")
        expected_store.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))
        )
        digests = (
            sha256(data).hexdigest()
            for data in (pack_ids(ids), (content or "").encode())
        )
        expected_round_trip.append((doc_id, len(ids), *digests))
        offset += len(ids) + 1
    assert_rows_equal(queries.token_store(spark, str(given_dir)), expected_store)
    assert_rows_equal(
        queries.bpe_round_trip(spark, str(given_dir)), expected_round_trip
    )


def test_pipeline_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, given_dir, scratch_dir, tmp_path
):
    texts = sorted(
        content or "" for (content,) in read_input_rows(given_dir, "documents", "text")
    )
    words = max(texts, key=lambda content: len(set(content.split()))).split()
    clean, exact_dup, near_dup = (" ".join(words[start::3][:200]) for start in range(3))
    contaminated = max(
        (content for (content,) in read_input_rows(given_dir, "benchmark", "text")),
        key=len,
    )
    injected = [
        clean,
        "12 34 ?",
        exact_dup,
        exact_dup,
        near_dup,
        f"{near_dup} and more",
        contaminated,
    ]
    injected += [
        *NON_LATIN_TEXTS,
        base64.b64encode(random.Random(1).randbytes(600)).decode(),
    ]
    input_dir = copy_tables_with_documents(
        given_dir, tmp_path, enumerate(injected, 10**9)
    )
    output_ids = [doc_id for doc_id, *_ in rows(corpus_pipeline.run(spark, input_dir))]
    assert sorted(doc_id - 10**9 for doc_id in output_ids if doc_id >= 10**9) == [
        0,
        3,
        4,
    ]
    assert len(set(output_ids)) == len(output_ids) > 0.8 * len(texts)
    assert [path.name.split("-")[1] for path in scratch_dir.iterdir()] == [
        "bpe_round_trip"
    ]


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("language_id", 10),
        ("exact_dedup", 10),
        ("near_dedup", 12),
        ("decontamination", 14),
    ],
)
def test_filter_stage_handles_edge_cases_and_conflicting_columns(
    spark, given_dir, name, count
):
    stage = dict(corpus_pipeline.STAGES)[name]
    df = create_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    df = with_conflicting_columns(df, "kept", "score", "n_hit", "component_id")
    filtered_df = stage(spark, df, str(given_dir))
    assert filtered_df.dtypes == df.dtypes
    assert len(rows(filtered_df)) == count and set(rows(filtered_df)) <= set(rows(df))


def test_trained_language_stage_handles_edge_cases_and_keeps_valid_text(
    spark, given_dir
):
    corpus_rows = read_input_rows(
        given_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    df = create_df(
        spark,
        corpus_rows + [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        DOCUMENTS_SCHEMA,
    )
    df = with_conflicting_columns(df, "score", "lang_pred")
    filtered_rows = rows(
        corpus_pipeline.keep_identified_languages(spark, df, str(given_dir))
    )
    assert set(filtered_rows) <= set(rows(df))
    assert sum(row[2] is not None for row in filtered_rows) >= 0.98 * len(corpus_rows)
    assert not {None, "", " \t\r\n ", "x" * 5_000} & {row[1] for row in filtered_rows}


def test_encode_stage_handles_edge_cases_and_conflicting_columns(spark, given_dir):
    df = create_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    encoded_df = corpus_pipeline.encode(
        spark, with_conflicting_columns(df, "n_tokens"), str(given_dir)
    )
    expected = [
        (doc_id, sha256((content or "").encode()).hexdigest())
        for doc_id, content in EDGE_CASE_ROWS
    ]
    assert_rows_equal(encoded_df.select("doc_id", "decoded_sha256"), expected)


def test_all_stages_handle_empty_input(spark, given_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_df(spark, [], DOCUMENTS_SCHEMA), str(given_dir)
        ).isEmpty()
