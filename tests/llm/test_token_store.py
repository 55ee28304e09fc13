"""Test that plane files round-trip exactly and that token ids match the tokenizers library."""

from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows
from tokenloom.llm.kernels.planes import PLANE_COUNTS, PlaneWriter, read_ids, to_planes
from tokenloom.llm.queries import TOKENIZER_FILE, vocabulary_path
from tokenloom.llm.token_store import (
    encode_with_eos,
    read_token_store,
    write_token_store,
)


def build_plane_file(chunks, block_ids, plane_count):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, block_ids, plane_count)
    for chunk in chunks:
        writer.append(np.array(chunk, "<u4"))
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.integers(1, 20),
    st.sampled_from(list(PLANE_COUNTS.values())),
    st.data(),
)
def test_read_ids_round_trips_any_range(chunks, block_ids, plane_count, data):
    ids = [token_id for chunk in chunks for token_id in chunk]
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    file = pa.BufferReader(build_plane_file(chunks, block_ids, plane_count))
    assert read_ids(file, start, stop).tolist() == ids[start:stop]


@cache
def byte_level_tokenizer():
    tokenizer_json = Path(vocabulary_path(TOKENIZER_FILE)).read_text("utf-8")
    return tokenizer_json, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("   \n\t\xa0'stave1.,!é×÷ɏж҂語🙂") | st.text()))
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer_json, tokenizer = byte_level_tokenizer()
    expected = [
        [*tokenizer.encode(content, add_special_tokens=False).ids, 2]
        for content in texts
    ]
    ids, offsets = encode_with_eos(pa.array(texts, pa.string()), tokenizer_json, 2)
    assert ids.tolist() == sum(expected, [])
    assert np.diff(offsets).tolist() == list(map(len, expected))


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0201, 0x0403])
    assert to_planes(ids, 4).tolist() == [[1, 3], [2, 4], [0, 0], [0, 0]]
    assert to_planes(ids, 32)[:3].tolist() == [[0b11], [0b10], [0]]


def test_read_ids_detects_truncation_and_corruption():
    content = build_plane_file([range(200)], 256, 4)
    with pytest.raises(ValueError, match="complete"):
        read_ids(pa.BufferReader(content[:-1]), 0, 1)
    with pytest.raises(zstandard.ZstdError):
        read_ids(pa.BufferReader(content[:40] + b"\xff" + content[41:]), 0, 1)


@pytest.mark.parametrize(
    ("name", "planes"),
    [(TOKENIZER_FILE, "byte"), (TOKENIZER_FILE, "bit"), ("word_bpe_49k.json", "byte")],
)
def test_documents_round_trip_in_id_order(spark, tmp_path, name, planes):
    documents = [*EDGE_CASE_ROWS, *((i * 7 % 61, text(i, i)) for i in range(61))]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, documents), "start", "tie"
    )
    store_path = tmp_path / "a store"
    write_options = {"planes": planes, "block_ids": 999, "shards": 4}
    write_token_store(
        documents_df, str(store_path), vocabulary_path(name), end_id=2, **write_options
    )
    # Simulate an orphaned file from a failed write attempt.
    (store_path / "planes" / "000001-abandoned.planes").write_bytes(b"incomplete")
    stored_df = read_token_store(spark, str(store_path))
    doc_ids, starts, counts, token_lists = zip(*rows(stored_df.sort("start")))

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, [*tokenizer.encode(content or "", add_special_tokens=False).ids, 2])
        for doc_id, content in documents
    ]
    assert_rows_equal(zip(doc_ids, token_lists), expected)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(counts) == [len(ids) for ids in token_lists]
    assert list(starts) == list(accumulate(counts, initial=0))[:-1]


def test_write_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        str(tmp_path),
        vocabulary_path(TOKENIZER_FILE),
        2,
    )
    write_token_store(*args)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)
