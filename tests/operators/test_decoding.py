"""Test decoding token ids through the vocabulary table."""

import random
from tests.support import assert_rows_equal, create_df
from tokenloom.operators.decoding import with_pieces

VOCABULARY = "byte_bpe_50k"


def test_with_pieces_returns_null_for_unknown_ids(spark):
    ids = [0, 172, None, -1, 50256]
    pieces_df = with_pieces(create_df(spark, zip(ids), "token_id int"), VOCABULARY)
    assert_rows_equal(pieces_df, zip(ids, ["!", "\ufffd", None, None, None]))
