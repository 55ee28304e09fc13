"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, rows
from tokenloom.llm.chosen_path import SimilaritySettings, outsider_blocks
from tokenloom.llm.components import connected_components
from tokenloom.llm.frames import Stored
from tokenloom.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tokenloom.operators.lookup import BROADCAST_LIMIT_SETTING

CLUSTERS_SCHEMA = (
    "crowd long, vertex long, n_shingles long, n_shared long, outside boolean"
)


def reference_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicates(data, width=3, percent=85):
    shingle_sets = []
    for _, content in data:
        words = (content or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    edges = [
        (src, dst)
        for (src, left), (dst, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]
    for idx, component in reference_components(range(len(data)), edges).items():
        min_id = min({data[member][0] for member in component} - {None}, default=None)
        yield data[idx][0], len(shingle_sets[idx]), min_id, data[idx][0] == min_id


def mutate_words(words, count, rng):
    mutated = list(words)
    for pos in rng.sample(range(len(words)), count):
        mutated[pos] = f"edit{rng.random()}"
    return " ".join(mutated)


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    long_text = random_words(7, 400)
    texts = [
        mutate_words(random_words(i // 4 + 10, 90), i % 4, rng) for i in range(120)
    ]
    # A transitive chain with disjoint endpoints, and pairs with similarity 0.85 and 0.84.
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        " ".join(random_words(seed, size))
        for seed, size in [(8, 102), (8, 87), (9, 102), (9, 86)]
    ]
    texts += [
        "two words",
        "TWO\t\x0bWORDS ",
        "two words more",
        "É b c",
        "é b c",
        "",
        " ",
    ]
    rng.shuffle(texts)
    data = [*EDGE_CASE_ROWS, *enumerate(texts), (None, "Two words")]
    df = with_conflicting_columns(
        create_documents_df(spark, data), "kept", "vertex", "sketch"
    )
    assert_rows_equal(
        mark_near_duplicates(df, SimilaritySettings(3, 0.85)),
        reference_near_duplicates(data),
    )


def test_groups_larger_than_leaf_size_match_brute_force(spark):
    rng = random.Random(2)
    base = random_words(3, 150)
    passage = random_words(4, 60)
    texts = [
        mutate_words(base, rng.choice([1, 1, 1, 2, 3, 4, 5]), rng) for _ in range(200)
    ]
    texts += [" ".join(passage + random_words(100 + i, i % 70)) for i in range(200)]
    texts += [" ".join(base)] * 200
    data = list(enumerate(texts))
    result = mark_near_duplicates(
        create_documents_df(spark, data), SimilaritySettings(3, 0.85, leaf_size=16)
    )
    assert_rows_equal(result, reference_near_duplicates(data))


def test_variants_similar_only_to_template_form_one_component(spark):
    template = random_words(6, 102)
    texts = [" ".join(template + random_words(100 + i, 15 + i % 5)) for i in range(300)]
    data = list(enumerate([*texts, *texts[:20], " ".join(template)]))
    result = mark_near_duplicates(
        create_documents_df(spark, data), SimilaritySettings(3, 0.85, leaf_size=16)
    )
    assert_rows_equal(result, reference_near_duplicates(data))


def test_outliers_share_a_block_with_every_candidate_match(spark):
    rng = random.Random(3)
    sizes = [rng.randint(90, 110) for _ in range(300)]
    members = [
        (0, i, size, size - rng.randrange(20), i % 3 > 0)
        for i, size in enumerate(sizes)
    ]
    blocks_by_vertex = defaultdict(set)
    blocks_df = outsider_blocks(
        create_df(spark, members, CLUSTERS_SCHEMA),
        SimilaritySettings(3, 0.85, leaf_size=4),
    )
    for block, vertex in rows(blocks_df.select("block", "vertex")):
        blocks_by_vertex[vertex].add(block)
    for pair in combinations(members, 2):
        _, (src, dst), n_shingles, n_shared, outlier_flags = zip(*pair)
        if any(outlier_flags) and 100 * min(n_shared) >= 85 * (
            sum(n_shingles) - min(n_shared)
        ):
            assert blocks_by_vertex[src] & blocks_by_vertex[dst]


def test_blocking_is_linear_for_clusters_just_below_threshold(spark):
    dissimilar = [(0, vertex, 110, 100, True) for vertex in range(-5_000, 0)]
    variants = [
        (1, vertex, 110 if vertex else 100, 100, True) for vertex in range(5_000)
    ]
    clusters_df = create_df(spark, dissimilar + variants, CLUSTERS_SCHEMA)
    assigned_vertices = [
        row[1]
        for row in rows(
            outsider_blocks(clusters_df, SimilaritySettings(3, 0.85, leaf_size=4))
        )
    ]
    assert set(assigned_vertices) == set(range(5_000)) and len(
        assigned_vertices
    ) < 1.1 * len(variants)


def test_cluster_of_recombined_passages_writes_few_block_rows(
    spark, configure, scratch_dir
):
    configure(BROADCAST_LIMIT_SETTING, 2**16)
    rng = random.Random(4)
    passages = [random_words(200 + i, 6) for i in range(40)]
    texts = (
        " ".join(sum(rng.sample(passages, 5), random_words(5, 100))) for _ in range(500)
    )
    data = list(enumerate(texts))
    result = mark_near_duplicates(
        create_documents_df(spark, data), SimilaritySettings(3, 0.85, leaf_size=8)
    )
    assert_rows_equal(result, reference_near_duplicates(data))
    *_, latest_blocks_dir = sorted(
        scratch_dir.glob("tokenloom-blocks-*"), key=lambda path: path.stat().st_mtime
    )
    assert spark.read.parquet(f"{latest_blocks_dir}/data").count() < len(data)


def test_keeps_one_row_per_component_with_all_columns(spark):
    base_text = " ".join(random_words(5, 100))
    duplicates = [
        (3, base_text + " end"),
        (2, base_text),
        (2, base_text),
        (4, base_text),
        (2, base_text.upper()),
        (None, base_text),
    ]
    singletons = [(5, "other"), (6, None), (7, "")]
    df = with_conflicting_columns(
        create_documents_df(spark, duplicates + singletons), "text_key", "component_id"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted(doc_id for doc_id, *_ in rows(deduped_df)) == [2, 5, 6, 7]


def test_empty_input_returns_empty_result(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_higher_recall_requires_more_trees():
    assert SimilaritySettings(threshold=1).trees == 1
    assert (
        SimilaritySettings(recall=0.9).trees
        < SimilaritySettings().trees
        < SimilaritySettings(recall=0.9999).trees
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(60)] + [
        (500, leaf) for leaf in range(400, 600, 3)
    ]
    components = defaultdict(set)
    labels = connected_components(create_df(spark, edges, "vertex long, other long"))
    for vertex, component in rows(labels.rows):
        components[component].add(vertex)
    assert sorted(components.values(), key=min) == [
        set(range(61)),
        {500, *range(400, 600, 3)},
    ]


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_non_broadcast_join_matches_broadcast_join(spark, configure, how):
    lookup_table = Stored.of(
        spark.range(0, 60, 2).selectExpr("id AS key", "-id AS value"), "entries"
    )
    skewed_df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 4, id % 50) AS key")
    expected = rows(lookup_table.attach_to(skewed_df, "key", how))
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert_rows_equal(lookup_table.attach_to(skewed_df, "key", how), expected)
