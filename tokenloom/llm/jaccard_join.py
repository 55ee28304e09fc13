"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. ``prefix_index`` computes the extended-prefix signatures of every distinct text: rare shingles
   individually and frequent ones in combinations. Any two matching texts share a signature.
2. Texts that share a signature are assigned to the *candidate group* (the ``crowd`` column) of the
   most central one. Near-duplicates share many signatures but few groups, which avoids comparing
   them once per signature.
3. Candidate groups are split into blocks, which are pruned using bounds and bitmaps. Only the
   remaining candidates are joined to their text and verified on full shingle sets (64-bit hashes).

Pairs are not materialized until they are verified. A group of any size is first connected block by
block at linear cost; only members outside its largest component are then compared with the rest.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    inline,
    length,
    nvl,
    sha2,
    substring,
    unhex,
)

from tokenloom.llm import blocking
from tokenloom.llm.components import connected_components
from tokenloom.llm.frames import text_or_empty
from tokenloom.llm.kernels.arrays import slice_batches_by_group
from tokenloom.llm.kernels.prefixes import PrefixScheme
from tokenloom.llm.kernels.shingles import ShingleSets
from tokenloom.llm.prefix_index import index_texts
from tokenloom.operators.lookup import Lookup
from tokenloom.runtime import (
    Batches,
    map_batches,
    materialize,
    materialize_with_metrics,
    repartition_by_keys,
)
from tokenloom.settings import require_at_least

# Per-row overhead added to the text size when sizing slices.
_ROW_BYTES = 64
_MEMBER_COLUMNS = ["vertex", "n_shingles", "n_shared"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join. Only the first two affect the result.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum Jaccard similarity at which two shingle sets match.
        class_limits: maximum document frequencies at which a shingle is used as a signature on its
            own, in pairs, and so on. Above the last limit, a signature needs one more shingle.
        block_size: number of texts per block, and per side of a tile.
        slice_bytes: mean size of the text that a task holds in memory at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (16, 1024)
    block_size: int = 512
    slice_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        require_at_least(
            1, shingle_words=self.shingle_words, slice_bytes=self.slice_bytes
        )
        require_at_least(4, block_size=self.block_size)
        if not 0 < self.exact_threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")
        if [1, *self.class_limits] != sorted([1, *self.class_limits]):
            raise ValueError("class_limits must ascend from 1 or more")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


DEFAULT_JOIN_SETTINGS = JoinSettings()


class SimilarPairs(NamedTuple):
    """The result of ``find_similar_pairs``.

    Attributes:
        members: ``doc_id, n_shingles, class_id, n_links`` for every input row.
        pairs: ``class_id, other_id, similarity`` for every pair of matching classes.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_groups(
    documents: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, n_shingles, component_id`` for every input row.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle has
    a single shingle of all its words. ``component_id`` is the smallest id in the row's connected
    component of matches. The similarity threshold is inclusive.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated; long
    texts result in smaller blocks. Rows with duplicate ids are each matched on their own text. A
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces empty output.
    """
    tables = _JoinTables(documents, settings)
    vertices = tables.texts.select("text_key", "vertex", "n_shingles").join(
        tables.keys, "text_key"
    )
    components = tables.components()
    component_ids = vertices.join(components, "vertex").groupBy("component")
    component_ids = Lookup.stored(
        component_ids.agg(F.min("first_id").alias("component_id")), "component"
    )
    vertex_labels = component_ids.join(components, "component", ["vertex"])
    text_labels = vertices.join(vertex_labels, "vertex", "left").selectExpr(
        "text_key", "n_shingles", "nvl(component_id, first_id) AS label"
    )
    return tables.label_rows(text_labels, "component_id")


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> SimilarPairs:
    """Return each matching pair of distinct texts once, and each row's class of exact duplicates.

    A class is identified by its smallest id. ``n_links`` is the number of other rows that a row
    matches, including its exact duplicates. It is derived from class sizes, so exact duplicates are
    never expanded into pairs.

    Edge cases are handled as in ``find_similar_groups``. Prefer that function for large groups of
    near-duplicates, where the number of pairs is quadratic in the number of texts.
    """
    tables = _JoinTables(documents, settings)
    class_sizes = tables.rows.groupBy("text_key").agg(count("*").alias("size"))
    vertices = tables.texts.select("text_key", "vertex", "n_shingles").join(
        tables.keys, "text_key"
    )
    vertices = vertices.join(class_sizes, "text_key")
    class_lookup = Lookup.stored(
        vertices.selectExpr("vertex", "(first_id, size) AS two"), "vertex", 16
    )
    edges = class_lookup.join(
        tables.all_links(), "vertex", ["other"]
    ).withColumnRenamed("two", "one")
    edges = class_lookup.join(edges, "other", ["vertex"])
    endpoints = edges.selectExpr(
        "stack(2, vertex, two.size, other, one.size) AS (vertex, size)"
    )
    neighbor_counts = endpoints.groupBy("vertex").agg(F.sum("size").alias("n_partners"))
    classes = vertices.join(neighbor_counts, "vertex", "left").selectExpr(
        "text_key",
        "n_shingles",
        "first_id AS label",
        "if(n_shingles = 0, 0, size - 1 + nvl(n_partners, 0)) AS n_links",
    )
    pairs = edges.selectExpr(
        "sort_array(array(one.first_id, two.first_id)) AS ids", "similarity"
    )
    return SimilarPairs(
        tables.label_rows(classes, "class_id", "n_links"),
        pairs.selectExpr("ids[0] AS class_id", "ids[1] AS other_id", "similarity"),
    )


class _JoinTables:
    """Intermediate tables of a join, materialized so that they survive executor loss.

    Attributes:
        rows: ``doc_id, text_key`` for every input row.
        keys: ``text_key, first_id`` for every distinct text.
        texts: the output of ``index_texts``.
        members: ``crowd, vertex, n_shingles, n_shared``, plus the candidate group's number of
            ``blocks`` if it needs more than one.
    """

    def __init__(self, documents: DataFrame, settings: JoinSettings):
        self._settings = settings
        self._threshold = settings.exact_threshold
        text = text_or_empty().cast("binary").alias("text")
        text_key = unhex(substring(sha2(text, 256), 1, 32)).alias("text_key")
        row_bytes = (length(text).cast("long") + _ROW_BYTES).alias("load")
        self.rows = materialize(
            documents.select("doc_id", text_key, row_bytes), "text-keys"
        )
        self.keys, self.texts = self._index(documents.select(text_key, text))
        self.members, self._has_large_crowds = self._crowds()

    def components(self) -> DataFrame:
        """Return ``(vertex, component)`` for every text with at least one match."""
        components = connected_components(
            self._links(self._dealt_blocks(self.members))
        ).rows
        if not self._has_large_crowds:
            return components
        unresolved, (n_members,) = materialize_with_metrics(
            self._divided(components), "crowds", "count(*)"
        )
        if not n_members:
            return components
        edges = self._links(self._tiles(unresolved)).drop("similarity")
        new_edges, (n_new_edges,) = materialize_with_metrics(edges, "links", "count(*)")
        return (
            connected_components(new_edges.union(components)).rows
            if n_new_edges
            else components
        )

    def all_links(self) -> DataFrame:
        """Return ``(vertex, other, similarity)`` for every matching pair."""
        small_blocks = self._dealt_blocks(self.members.filter("blocks IS NULL"))
        large_groups = self.members.filter("blocks IS NOT NULL").selectExpr(
            "crowd", *_MEMBER_COLUMNS, "vertex AS component", "true AS outside"
        )
        edges = self._links(
            small_blocks.unionByName(self._tiles(large_groups)), spanning=False
        )
        return materialize(edges.distinct(), "links")

    def label_rows(
        self, text_labels: DataFrame, name: str, *extra_columns: str
    ) -> DataFrame:
        """Join each row to the ``label`` of its text. Rows without shingles use their own id."""
        label_lookup = Lookup(
            materialize(text_labels, "text-labels"), "text_key", value_bytes=32
        )
        return label_lookup.join(self.rows, "text_key", ["doc_id"]).selectExpr(
            "doc_id",
            "n_shingles",
            f"if(n_shingles = 0, doc_id, label) AS {name}",
            *extra_columns,
        )

    def _index(self, contents: DataFrame) -> tuple[DataFrame, DataFrame]:
        slice_bytes = self._settings.slice_bytes
        key_stats = self.rows.groupBy("text_key").agg(
            expr("min(doc_id) AS first_id"),
            expr(f"sum(load) - max(load) > {slice_bytes // 4} AS is_hot"),
            expr("if(is_hot, max(load), sum(load)) AS load"),
        )
        keys, (n_hot, total_bytes) = materialize_with_metrics(
            key_stats, "keys", "count_if(is_hot)", "sum(load)"
        )
        if n_hot:
            # A slice can drop a few duplicates itself. Hot keys are deduplicated before the shuffle.
            hot_keys = Lookup.sized(
                keys.filter("is_hot").select("text_key"), "text_key", n_hot
            )
            deduplicated = hot_keys.join(
                contents, "text_key", ["text_key"], "semi"
            ).distinct()
            contents = hot_keys.join(contents, "text_key", ["text_key"], "anti").union(
                deduplicated
            )
        scheme = PrefixScheme(self._threshold, self._settings.class_limits)
        n_slices = math.ceil((total_bytes or 0) / slice_bytes)
        texts = index_texts(contents, n_slices, self._settings.shingle_words, scheme)
        return keys.select("text_key", "first_id"), materialize(texts, "prefix-index")

    def _crowds(self) -> tuple[DataFrame, bool]:
        postings = self.texts.select("vertex", "n_shingles", inline("postings"))
        postings = postings.withColumn(
            "slack", expr(blocking.overlap_slack(self._threshold))
        )
        signature_stats = postings.groupBy("signature").agg(
            expr("min(vertex) AS crowd"),
            expr("max(vertex) AS last"),
            expr("max(slack) AS best"),
        )
        shared_signatures = materialize(
            signature_stats.filter("crowd < last AND best >= 0").drop("last"),
            "signatures",
        )
        shared_postings = Lookup(shared_signatures, "signature").join(
            postings, "signature", ["vertex"], "inner"
        )
        grouped = shared_postings.filter("slack + best >= 0").groupBy(
            "crowd", "vertex", "n_shingles"
        )
        members = materialize(
            grouped.agg(F.max("n_shared").alias("n_shared")), "crowds"
        )
        n_blocks = blocking.block_count(self._settings.block_size).alias("blocks")
        block_counts = members.groupBy("crowd").agg(n_blocks).filter("blocks > 1")
        large_groups, (n_large,) = materialize_with_metrics(
            block_counts, "large-crowds", "count(*)"
        )
        return (
            Lookup.sized(large_groups, "crowd", n_large).join(
                members, "crowd", ["vertex"]
            ),
            n_large > 0,
        )

    def _dealt_blocks(self, members: DataFrame) -> DataFrame:
        """Assign the members of each candidate group to blocks.

        A small group is a single block. A large group is hash-partitioned twice with different
        salts, and its central vertex is replicated to every block.
        """
        first_bucket, second_bucket = (
            f"pmod(xxhash64(vertex, {salt}), blocks)" for salt in range(2)
        )
        buckets_expr = f"""CASE
            WHEN blocks IS NULL THEN array(0L)
            WHEN vertex = crowd THEN sequence(0, 2 * blocks - 1)
            ELSE array({first_bucket}, blocks + {second_bucket})
        END"""
        return members.selectExpr("*", f"explode({buckets_expr}) AS place").selectExpr(
            "xxhash64(crowd, place) AS block", *_MEMBER_COLUMNS, "vertex AS component"
        )

    def _divided(self, components: DataFrame) -> DataFrame:
        """Return the members of large candidate groups that still span multiple components.

        Groups with the same largest component are merged. Members of any other component are
        flagged as ``outside``.
        """
        large_groups = self.members.filter("blocks IS NOT NULL").join(
            components, "vertex", "left"
        )
        large_groups = large_groups.withColumn("component", nvl("component", "vertex"))
        component_sizes = large_groups.groupBy("crowd", "component").count()
        largest_components = component_sizes.groupBy("crowd").agg(
            expr("max(struct(count, component)).component AS main"),
            expr("count(*) AS parts"),
        )
        largest_lookup = Lookup.stored(
            largest_components.filter("parts > 1").drop("parts"), "crowd"
        )
        return (
            largest_lookup.join(large_groups, "crowd", ["vertex"], "inner")
            .groupBy("main", "vertex", "n_shingles", "component")
            .agg(F.max("n_shared").alias("n_shared"))
            .selectExpr(
                "main AS crowd",
                *_MEMBER_COLUMNS,
                "component",
                "component != main AS outside",
            )
        )

    def _tiles(self, groups: DataFrame) -> DataFrame:
        return blocking.build_outlier_blocks(
            groups, self._threshold, self._settings.block_size
        )

    def _links(self, blocks: DataFrame, spanning: bool = True) -> DataFrame:
        """Return the edges within ``blocks``, or with ``spanning`` just enough to keep connectivity."""
        indexed = self.texts.filter("bitmap IS NOT NULL")
        with_bitmaps = blocks.join(
            indexed.select("vertex", "bitmap").hint("merge"), "vertex"
        )
        candidates = blocking.prune_blocks(with_bitmaps, self._threshold)
        with_texts = candidates.join(
            indexed.select("vertex", "text").hint("merge"), "vertex"
        )
        sorted_blocks = repartition_by_keys(with_texts, "block").sortWithinPartitions(
            "block", "vertex"
        )
        verify = partial(_verify_candidates, settings=self._settings, spanning=spanning)
        return map_batches(
            sorted_blocks, verify, "vertex long, other long, similarity double"
        )


def _verify_candidates(
    batches: Batches, settings: JoinSettings, spanning: bool
) -> Batches:
    for batch in slice_batches_by_group(batches, "block", "text"):
        shingle_sets, edges = ShingleSets.of(batch["text"], settings.shingle_words), []
        vertices = batch["vertex"].to_numpy()
        for block in blocking.block_slices(batch):
            block_sets = shingle_sets.part(block.start, block.stop)
            intersections = block_sets.intersections()
            sizes = block_sets.sizes
            adjacency = blocking.meets_threshold(
                intersections, sizes, settings.exact_threshold
            )
            if spanning:
                roots = blocking.label_components(adjacency)
                src = np.flatnonzero(roots != np.arange(len(roots)))
                dst = roots[src]
            else:
                src, dst = np.nonzero(np.tril(adjacency, -1))
            overlap = intersections[src, dst]
            similarity = overlap / (sizes[src] + sizes[dst] - overlap)
            edges.append((vertices[block][src], vertices[block][dst], similarity))
        columns = [np.concatenate(column) for column in zip(*edges)]
        yield pa.record_batch(columns, ["vertex", "other", "similarity"])
