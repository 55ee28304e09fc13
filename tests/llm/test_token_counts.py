"""Test the distributed separator scan against a sequential reference implementation."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal
from tokenloom.llm.token_counts import count_tokens

EOS_ID = 0x0101
TOKEN_FILES = {
    "mixed.bin": np.random.default_rng(0).choice([5, 6, 7, 8, EOS_ID], 300).tolist(),
    "long document.bin": [1, EOS_ID, *[9] * 200, EOS_ID, 3],
    "only-separators.bin": [EOS_ID] * 17,
    "no-separator.bin": [4] * 64,
    # The separator's byte pattern spans two adjacent ids, where it must not match.
    "misaligned%20.bin": [0x0100, 0x0001, EOS_ID],
    "repeated.bin": [0x0100, 0x0001, EOS_ID],
    "empty.bin": [],
}


def reference_document_spans(name, ids):
    doc_no = start = 0
    for position, token_id in enumerate(ids):
        if token_id == EOS_ID:
            yield name, doc_no, start, position - start, True
            doc_no, start = doc_no + 1, position + 1
    if start < len(ids):
        yield name, doc_no, start, len(ids) - start, False


@pytest.mark.parametrize(
    ("id_bytes", "block_ids"), [(2, 1), (2, 16), (4, 7), (4, 2**22)]
)
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, id_bytes, block_ids
):
    for name, ids in TOKEN_FILES.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    counts_df = count_tokens(spark, str(tmp_path), EOS_ID, id_bytes, block_ids)
    actual_df = counts_df.selectExpr(
        "substring_index(file, '/', -1)", *counts_df.columns[1:]
    )
    assert_rows_equal(
        actual_df,
        [
            row
            for name, ids in TOKEN_FILES.items()
            for row in reference_document_spans(name, ids)
        ],
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_ID).isEmpty()


def test_rejects_truncated_file_and_out_of_range_separator(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="ends inside a token id"):
        count_tokens(spark, str(tmp_path), EOS_ID)
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, str(tmp_path), 2**16)
