"""Test the prefix-filtering Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_near_dedup import reference_near_duplicates, mutate_words
from tests.support import assert_rows_equal
from tokenloom.llm.jaccard_join import (
    JoinSettings,
    find_similar_groups,
    find_similar_pairs,
)
from tokenloom.llm.kernels.bitmaps import hamming_lower_bounds, parity_bitmap
from tokenloom.llm.kernels.prefixes import PrefixScheme, frequency_levels
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING

BASE_SETTINGS = JoinSettings(shingle_words=3, threshold=0.9)
# Low limits, so a few hundred texts produce frequent shingles, oversized buckets and hot keys.
SMALL_BLOCK_SETTINGS = replace(
    BASE_SETTINGS, class_limits=(2, 16), block_size=16, slice_bytes=2**14
)


def brute_force_groups(data):
    return [row[:3] for row in reference_near_duplicates(data, percent=90)]


def random_tokens(rng, count):
    return rng.integers(2**64, size=count, dtype=np.uint64)


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 600),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.sampled_from([(), (2,), (2, 8), (1, 1, 4)]),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_signature_with_valid_bounds(
    overlap, percent, limits, seed
):
    rng = np.random.default_rng(seed)
    union_size = 100 * overlap // percent
    tokens = random_tokens(rng, union_size)
    split_idx = rng.integers(overlap, union_size + 1)
    # Worst case: the non-shared tokens are the rarest, so they fill the prefixes first.
    levels = np.sort(rng.integers(rng.integers(1, 6), 6, union_size))[::-1].astype(
        np.uint8
    )
    scheme = PrefixScheme(Fraction(percent, 100), limits)
    signature_bounds = []
    for indices in (np.r_[:split_idx], np.r_[:overlap, split_idx:union_size]):
        indices = indices[np.argsort(tokens[indices])]
        signature_bounds.append(
            dict(zip(*scheme.signatures(tokens[indices], levels[indices])))
        )
    left, right = signature_bounds
    assert (
        max(min(left[key], right[key]) for key in left.keys() & right.keys()) >= overlap
    )


def test_combines_frequent_tokens_with_bounded_signature_count():
    scheme = PrefixScheme(Fraction(9, 10), (16, 1024))
    tokens = np.sort(random_tokens(np.random.default_rng(0), 20_000))
    for count, max_signatures in [(1, 0), (16, 2_001), (17, 6_000), (1025, 12_000)]:
        signatures, _ = scheme.signatures(
            tokens, frequency_levels(np.full(len(tokens), count))
        )
        assert max_signatures / 3 <= len(signatures) <= max_signatures
        assert np.isin(signatures - 14, tokens).any() == (count == 16)


@settings(deadline=None)
@given(st.integers(0, 300), st.integers(0, 300), st.integers(0, 300))
def test_bitmap_bound_never_exceeds_symmetric_difference(
    n_left_only, overlap, n_right_only
):
    tokens = random_tokens(
        np.random.default_rng(overlap), n_left_only + overlap + n_right_only
    )
    bitmaps = parity_bitmap(tokens[: n_left_only + overlap]), parity_bitmap(
        tokens[n_left_only:]
    )
    assert hamming_lower_bounds(bitmaps)[0, 1] <= n_left_only + n_right_only


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    long_text = random_words(7, 400)
    texts = [
        mutate_words(random_words(i // 4 + 10, 130), i % 4, rng) for i in range(120)
    ]
    # A transitive chain with disjoint endpoints, and pairs with similarity 0.90 and 0.89.
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        " ".join(random_words(seed, size))
        for seed, size in [(8, 102), (8, 92), (9, 102), (9, 91)]
    ]
    texts += [" ".join(random_words(99, size)) for size in range(1, 20)]
    texts += [
        "two words",
        "TWO\t\x0bWORDS ",
        "two words more",
        "É b c",
        "é b c",
        "",
        " ",
    ]
    texts.append(mutate_words(random_words(1, 60_000), 900, rng))
    rng.shuffle(texts)
    data = [*EDGE_CASE_ROWS, *enumerate(texts), (None, "Two words")]
    df = with_conflicting_columns(
        create_documents_df(spark, data), "text_key", "vertex", "load", "component_id"
    )
    assert_rows_equal(find_similar_groups(df, BASE_SETTINGS), brute_force_groups(data))


def make_clustered_texts():
    rng = random.Random(2)
    base = random_words(3, 150)
    template = random_words(6, 100)
    passages = [random_words(200 + i, 6) for i in range(6)]
    texts = [
        mutate_words(base, rng.choice([1, 1, 2, 2, 3, 4]), rng) for _ in range(150)
    ]
    texts += [" ".join(template + random_words(100 + i, 8 + i % 5)) for i in range(100)]
    texts += [
        " ".join(sum(rng.sample(passages, 3), random_words(5, 100))) for _ in range(100)
    ]
    return [*texts, " ".join(template), *[texts[0]] * 150]


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_groups_match_brute_force_on_skewed_data(spark, configure, can_broadcast):
    if not can_broadcast:
        configure(BROADCAST_LIMIT_SETTING, 0)
    data = list(enumerate(make_clustered_texts()))
    assert_rows_equal(
        find_similar_groups(create_documents_df(spark, data), SMALL_BLOCK_SETTINGS),
        brute_force_groups(data),
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = make_clustered_texts()
    shingle_sets = {
        texts.index(text): set(zip(*(text.split()[i:] for i in range(3))))
        for text in texts
    }
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if 10 * len(left & right) >= 9 * len(left | right)
    ]
    members_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, list(enumerate(texts))), SMALL_BLOCK_SETTINGS
    )
    assert_rows_equal(pairs_df, expected)
    assert_rows_equal(
        members_df.groupBy("class_id").count(), Counter(map(texts.index, texts)).items()
    )
    edges = {edge for src, dst, _ in expected for edge in [(src, dst), (dst, src)]}
    class_ids = list(map(texts.index, texts))
    counts = [
        sum(src == dst or (src, dst) in edges for dst in class_ids) for src in class_ids
    ]
    assert_rows_equal(members_df.selectExpr("doc_id", "n_links + 1"), enumerate(counts))


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_link_counts_handle_edge_cases_and_exclude_transitive_links(
    spark, configure, can_broadcast
):
    if not can_broadcast:
        configure(BROADCAST_LIMIT_SETTING, 0)
    first, middle, last = (
        " ".join(random_words(4, 110)[start : start + 100]) for start in (0, 4, 8)
    )
    cases = [
        (1, first, 2),
        (1, first, 2),
        (None, middle, 3),
        (1, last, 1),
        (2, "alone", 0),
    ]
    cases += [
        (3, None, 0),
        (4, "", 0),
        (5, "", 0),
        (6, "Two words", 1),
        (7, "two\twords", 1),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in cases]), "size", "n_links"
    )
    members_df, _ = find_similar_pairs(df, BASE_SETTINGS)
    assert_rows_equal(
        members_df.select("doc_id", "n_links"), [row[::2] for row in cases]
    )


@pytest.mark.parametrize("values", [[], [(1, None), (2, ""), (3, " ")]])
def test_handles_empty_input_and_blank_texts(spark, values):
    assert_rows_equal(
        find_similar_groups(create_documents_df(spark, values)),
        [(doc_id, 0, doc_id) for doc_id, _ in values],
    )


@pytest.mark.parametrize(
    "bad", [{"threshold": 0}, {"class_limits": (8, 2)}, {"block_size": 3}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        JoinSettings(**bad)
