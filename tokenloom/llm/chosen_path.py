"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash tokens and partitions its texts by their values. Two texts
match on a token with probability equal to their Jaccard similarity. Splitting stops at

* a *leaf*, which is small enough for an all-pairs comparison, or
* a *dense* node, which is large and holds most of its parent's texts. These are near-duplicates, so
  further splits would only separate matching pairs. Dense nodes are resolved exactly, in blocks.

This module only selects which texts are compared. It produces ``(block, vertex)`` rows.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from tokenloom.llm import blocking
from tokenloom.llm.frames import Stored
from tokenloom.runtime import materialize
from tokenloom.settings import require_at_least

# Each node samples one token from each section of a text's sketch.
TOKENS_PER_NODE = 3
SECTION_TOKENS = 48
SKETCH_TOKENS = TOKENS_PER_NODE * SECTION_TOKENS
TOKEN_BYTES = 2

# Tile side length, in leaves. Larger tiles replicate each member fewer times.
_LEAVES_PER_TILE = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria and search parameters for the similarity join.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum Jaccard similarity for two shingle sets to match.
        recall: probability of finding a pair exactly at the threshold, even among many similar
            texts. More similar pairs, and pairs that resemble no other texts, are missed far less.
        leaf_size: maximum number of texts in a node that is compared exhaustively.
        seed: random seed for the MinHash permutations and the trees.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    leaf_size: int = 128
    seed: int = 42

    def __post_init__(self) -> None:
        require_at_least(1, shingle_words=self.shingle_words)
        require_at_least(4, leaf_size=self.leaf_size)
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def dense_share(self) -> float:
        """Fraction of its parent's texts above which a large node is considered dense."""
        return 0.75 * self.threshold**TOKENS_PER_NODE

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach ``recall``.

        At each node, a matching pair is either separated, passed to a node that splits again (with
        probability at most about ``dense_share``), or passed to a node where it is compared.
        """
        miss_prob = (1 - self.threshold**TOKENS_PER_NODE) / (1 - self.dense_share)
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def build_trees(
    texts_df: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame | None]:
    """Build all trees at once from ``(vertex, n_shingles, sketch)`` rows, one level per pass.

    Returns the leaf blocks and the ``(node, first_vertex, vertex, n_shingles)`` members of dense
    nodes, or None if there are no dense nodes. Only node sizes and vertex ids are shuffled.
    """
    roots = array(
        *(expr(f"xxhash64({similarity.seed}, {n})") for n in range(similarity.trees))
    )
    base_cols = ["vertex", "n_shingles", "sketch"]
    members_df = texts_df.select(
        *base_cols, expr("bigint(NULL) AS parent_load"), explode(roots).alias("node")
    )
    load_expr = f"sum({blocking.block_weight(similarity.leaf_size)})"
    is_dense_expr = f"{load_expr} > {similarity.dense_share}D * max(parent_load)"
    leaf_dfs, dense_dfs = [], []
    while True:
        members_df = members_df.withColumn("node", _child_node_id())
        nodes_df = members_df.groupBy("node").agg(
            expr(f"{load_expr} AS load"),
            expr("min(vertex) AS first_vertex"),
            expr(f"({is_dense_expr}) IS TRUE AS dense"),
        )
        large_nodes = Stored.of(
            nodes_df.filter(col("load") > similarity.leaf_size), "large-nodes"
        )
        if not large_nodes.count:
            leaf_dfs.append(members_df.select("node", "vertex"))
            break
        leaf_dfs.append(
            large_nodes.attach_to(members_df.select("node", "vertex"), "node", "anti")
        )
        members_df = materialize(
            large_nodes.attach_to(members_df, "node"), "node-members"
        )
        dense_flags = {
            row.dense for row in large_nodes.rows.select("dense").distinct().collect()
        }
        if True in dense_flags:
            dense_df = members_df.filter("dense")
            dense_dfs.append(
                dense_df.select("node", "first_vertex", "vertex", "n_shingles")
            )
        if False not in dense_flags:
            break
        members_df = members_df.filter("NOT dense").selectExpr(
            *base_cols, "load AS parent_load", "node"
        )
    all_dense_df = reduce(DataFrame.union, dense_dfs) if dense_dfs else None
    return _build_leaf_blocks(reduce(DataFrame.union, leaf_dfs)), all_dense_df


def build_overlapping_blocks(
    dense_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build blocks that connect most of a large near-duplicate cluster at linear cost.

    The dense nodes of all trees are merged into clusters (the ``crowd`` column), and each cluster
    is hash-partitioned into blocks twice.
    """
    members_df = dense_df.groupBy("vertex", "n_shingles").agg(
        F.min("first_vertex").alias("crowd")
    )
    sizes_df = members_df.groupBy("crowd").agg(
        blocking.block_count(similarity.leaf_size).alias("blocks")
    )
    joined_df = Stored.of(sizes_df, "crowds").attach_to(members_df, "crowd")
    return joined_df.selectExpr("*", "explode(array(0, 1)) AS deal").selectExpr(
        "xxhash64(crowd, deal, pmod(xxhash64(vertex, deal), blocks)) AS block", "vertex"
    )


def find_disconnected_clusters(dense_df: DataFrame, components: Stored) -> Stored:
    """Return ``(crowd, vertex, n_shingles, component, outside)`` for disconnected dense nodes.

    Nodes with the same largest component are merged into one cluster (``crowd``) to avoid repeating
    work across trees. Members of the cluster's other components are flagged as ``outside``.
    """
    members_df = components.attach_to(dense_df, "vertex", "left").selectExpr(
        "node", "vertex", "n_shingles", "nvl(component, vertex) AS component"
    )
    component_sizes_df = members_df.groupBy("node", "component").count()
    largest_df = component_sizes_df.groupBy("node").agg(
        expr("max(struct(count, component)).component AS crowd"),
        expr("count(*) AS parts"),
    )
    disconnected_nodes = Stored.of(
        largest_df.filter("parts > 1").drop("parts"), "divided-nodes"
    )
    clusters_df = disconnected_nodes.attach_to(members_df, "node").selectExpr(
        "crowd", "vertex", "n_shingles", "component", "component != crowd AS outside"
    )
    return Stored.of(clusters_df.distinct(), "crowds")


def outsider_blocks(
    clusters_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build outlier blocks from ``find_disconnected_clusters`` rows with ``n_shared`` added."""
    tile_size = _LEAVES_PER_TILE * similarity.leaf_size
    return blocking.build_outlier_blocks(
        clusters_df, similarity.exact_threshold, tile_size
    )


def _child_node_id() -> Column:
    """Return a text's child node id: a hash of the current node and the tokens it samples."""
    positions = [
        f"{section * SECTION_TOKENS} + pmod(hash(node, {section}), {SECTION_TOKENS})"
        for section in range(TOKENS_PER_NODE)
    ]
    tokens = [
        f"substr(sketch, ({pos}) * {TOKEN_BYTES} + 1, {TOKEN_BYTES})"
        for pos in positions
    ]
    return expr(f"xxhash64(node, {', '.join(tokens)})")


def _build_leaf_blocks(members_df: DataFrame) -> DataFrame:
    """Build one block per distinct leaf with multiple texts. Most trees produce the same leaves."""
    leaves_df = members_df.groupBy("node").agg(
        expr("sort_array(collect_list(vertex)) AS vertices")
    )
    distinct_df = leaves_df.filter("size(vertices) > 1").select("vertices").distinct()
    blocks_df = distinct_df.selectExpr("xxhash64(vertices) AS block", "vertices")
    return blocks_df.selectExpr("block", "explode(vertices) AS vertex")
