"""Test token alignment against the tokenizer libraries, and sparse matrix products against dense ones."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, compress, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    tiktoken_codec,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, rows
from tokenloom.llm import queries
from tokenloom.llm.kernels.sparse import Csr
from tokenloom.llm.token_alignment import align_tokens, count_pairs, score_links
from tokenloom.llm.token_bytes import load_tokenizer
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING

TOKENIZER_PATHS = [
    queries.vocabulary_path(name)
    for name in (queries.TOKENIZER_FILE, queries.SENTENCEPIECE_MODEL_FILE)
]
EDGE_CASE_TEXTS = [
    "  two  spaces ",
    "<s></s><unk><0x41><|endoftext|>",
    "a▁b",
    "\n\n\t",
    "語言🙂é",
]
FRAGMENTS = [*" \n\r\t.,'-=1é語🙂\x00 ▁́", "   ", "the", "ing", "'s", "<s>", "x" * 9]


@cache
def libraries():
    hf_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def piece_bytes(token_id):
    piece = libraries()[1].id_to_piece(token_id)
    is_byte = libraries()[1].is_byte(token_id)
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


def reference_alignment_groups(content):
    """Return the token ids from both tokenizers for each alignment group."""
    if not content:
        return []
    ids_a = libraries()[0].encode(f" {content}", add_special_tokens=False).ids
    ids_b = libraries()[1].encode(content)
    token_bytes = tiktoken_codec().decode_tokens_bytes(ids_a), list(
        map(piece_bytes, ids_b)
    )
    if any(b"".join(side) != f" {content}".encode() for side in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
    boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = defaultdict(lambda: ([], []))
    for side, ids in enumerate([ids_a, ids_b]):
        group_idx = 0
        for token_id, end in zip(ids, end_offsets[side]):
            groups[group_idx][side].append(token_id)
            group_idx += end in boundaries
    return list(groups.values())


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_alignment_scores(documents):
    """Yield each document's id, four counts, formatted groups, ``n_best`` and ``count_sum``."""
    groups_by_doc = [reference_alignment_groups(content) for _, content in documents]
    links_by_doc = [
        Counter(pair for group in doc_groups for pair in product(*group))
        for doc_groups in groups_by_doc
    ]
    doc_counts = Counter(pair for links in links_by_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), groups, links in zip(documents, groups_by_doc, links_by_doc):
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(
            occurrences
            for pair, occurrences in links.items()
            if doc_counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(
            occurrences * doc_counts[pair] for pair, occurrences in links.items()
        )
        yield doc_id, n_a, n_b, len(groups), links.total(), format_groups(
            groups
        ), n_best, count_sum


@settings(deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([2, 2**28]))
def test_sparse_matmul_matches_dense(seed, limit):
    rng = np.random.default_rng(seed)
    height, inner, width = rng.integers(0, 12, 3).tolist()

    def make_dense_and_sparse(shape):
        dense = rng.integers(limit, size=shape) * (rng.random(shape) < 0.4)
        row_indices, col_indices = rng.permutation(np.argwhere(dense)).T
        return dense, Csr.of_entries(
            row_indices, col_indices, dense[row_indices, col_indices], *shape
        )

    (left, sparse_left), (right, sparse_right) = make_dense_and_sparse(
        (height, inner)
    ), make_dense_and_sparse((width, inner))
    actual = sparse_left @ sparse_right.transposed()
    expected = left @ right.T
    assert np.array_equal([actual.rows, actual.columns], np.nonzero(expected))
    assert np.array_equal(actual.values, expected[expected > 0])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    with open(TOKENIZER_PATHS[1], "rb") as model_file:
        tokens, is_lossless = load_tokenizer(model_file.read()).tokenize(
            pa.array(f" {t}" for t in texts)
        )
    lossless_texts = [content for content in texts if "▁" not in content]
    actual = [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])]
    assert list(compress(actual, is_lossless)) == list(
        map(libraries()[1].encode, lossless_texts)
    )
    assert list(compress(texts, is_lossless)) == lossless_texts


def test_align_tokens_returns_detail_columns_without_shuffle(spark):
    aligned_df = align_tokens(
        create_documents_df(spark, [(1, "in 1984é"), (2, None)]).coalesce(1),
        *TOKENIZER_PATHS,
    )
    [text_row, null_row] = aligned_df.collect()
    groups = reference_alignment_groups("in 1984é")
    assert [tuple(map(len, group)) for group in groups] == [(1, 1), (1, 5), (1, 1)]
    assert [text_row.ids_a, text_row.ids_b] == [sum(side, []) for side in zip(*groups)]
    assert text_row.overlaps == [
        (0, 0, 3),
        *((1, position, 1) for position in range(1, 6)),
        (2, 6, 2),
    ]
    assert text_row.links == sorted(
        (*pair, 1) for group in groups for pair in product(*group)
    )
    assert null_row == (2, 0, 0, 0, 0, [], [], [], "", [])
    assert "Exchange" not in get_executed_plan(aligned_df)


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_edge_case_scores_match_reference(spark, configure, can_broadcast):
    if not can_broadcast:
        configure(BROADCAST_LIMIT_SETTING, 0)
    documents = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "the same in 1984")] * 30,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, documents), "links", "n_a", "n_best"
    )
    aligned_df = align_tokens(
        documents_df.coalesce(2), *TOKENIZER_PATHS, details=["groups", "links"]
    )
    assert_rows_equal(score_links(aligned_df), reference_alignment_scores(documents))


def test_large_group_links_are_counted_without_materializing_them(spark):
    content = "er" * 100_000
    expected = sum(len(a) * len(b) for a, b in reference_alignment_groups(content))
    aligned_df = align_tokens(
        create_documents_df(spark, [(1, content)]), *TOKENIZER_PATHS, details=["links"]
    )
    assert rows(score_links(aligned_df).select("n_links", "count_sum")) == [
        (expected, expected)
    ]
    assert expected > 2**31


def test_tied_pairs_are_all_marked_best(spark):
    pairs_df = count_pairs(
        align_tokens(
            create_documents_df(spark, [(1, "1984"), (2, "1984")]), *TOKENIZER_PATHS
        )
    )
    assert_rows_equal(pairs_df.select("n_documents", "is_best"), [(2, True)] * 5)


def test_invalid_utf8_empty_input_and_unknown_details(spark):
    # The invalid UTF-8 byte is synthetic test data.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert rows(align_tokens(invalid_df, *TOKENIZER_PATHS, details=[])) == [
        (1, 0, 0, 0, 0)
    ]
    assert score_links(
        align_tokens(create_documents_df(spark, []), *TOKENIZER_PATHS)
    ).isEmpty()
    with pytest.raises(ValueError, match="no details named"):
        align_tokens(invalid_df, *TOKENIZER_PATHS, details=["text"])


def test_token_alignment_query_matches_reference(spark, given_dir):
    documents = rows(
        pq.read_table(given_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (*counts, n_best, count_sum, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups, n_best, count_sum in reference_alignment_scores(documents)
    ]
    assert_rows_equal(queries.token_alignment(spark, str(given_dir)), expected)
