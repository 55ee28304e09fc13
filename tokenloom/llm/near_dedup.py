"""Near-duplicate document detection using a Chosen Path set similarity join.

Exact duplicates collapse into a single vertex with a MinHash sketch. ``chosen_path`` assigns the
vertices to small blocks. Only texts assigned to a block are shuffled; each block is compared
exhaustively on its full shingle sets and emits a spanning forest rather than all matching pairs.

If a large cluster remains disconnected, its members are first compared by bitmap, and texts are
joined in only for those that could still match.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tokenloom.llm import blocking, chosen_path
from tokenloom.llm.chosen_path import SKETCH_TOKENS, TOKEN_BYTES, SimilaritySettings
from tokenloom.llm.components import connected_components
from tokenloom.llm.frames import (
    Stored,
    temp_column_name,
    text_or_empty,
    text_udf,
    with_struct_fields,
)
from tokenloom.llm.kernels.arrays import (
    binary_array,
    slice_batches,
    is_run_start,
    slice_batches_by_group,
)
from tokenloom.llm.kernels.bitmaps import parity_bitmap
from tokenloom.llm.kernels.shingles import ShingleSets
from tokenloom.operators.lookup import broadcast_capacity
from tokenloom.runtime import Batches, map_batches, materialize, repartition_by_keys

DEFAULT_SIMILARITY = SimilaritySettings()


def mark_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle forms
    a single shingle of all its words. ``component_id`` is the smallest ID in the row's connected
    component, and ``kept`` is true for the rows with that ID.

    Null, empty and blank texts have no shingles and match nothing. Rows that share an ID are each
    evaluated on their own text. ``component_id`` is null only if the component has no non-null ID.
    Other columns are ignored, and empty input gives empty output. Texts are never truncated; long
    texts reduce the size of their blocks instead.
    """
    groups = _group_near_duplicates(documents, similarity)
    labelled_df = groups.verdicts.attach_to(
        groups.rows.drop("sketch"), "text_key", "left"
    )
    component_id = coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return labelled_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per component, with the smallest ID and all columns unchanged."""
    key_col, component_col, keep_col, copies_col = (
        temp_column_name() for _ in range(4)
    )
    decisions = _group_near_duplicates(documents, similarity).verdicts.renamed(
        key_col, component_col, keep_col, copies_col
    )
    labelled_df = decisions.attach_to(
        documents.withColumn(key_col, _text_key()), key_col, "left"
    )
    is_canonical = col(keep_col) & col(component_col).eqNullSafe(col("doc_id"))
    deduped_df = labelled_df.filter(col(keep_col).isNull() | is_canonical)
    may_have_duplicates = (col(keep_col) & (col(copies_col) > 1)).eqNullSafe(True)
    if not decisions.rows.filter(may_have_duplicates).isEmpty():
        deduped_df = deduped_df.filter(~may_have_duplicates).union(
            deduped_df.filter(may_have_duplicates).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col, component_col, keep_col, copies_col)


@dataclass(frozen=True)
class _DuplicateGroups:
    """Document sketches and deduplication decisions.

    Attributes:
        rows: ``(doc_id, text_key, n_shingles, sketch)`` for each input row.
        verdicts: ``(text_key, component_id, stays, copies)`` for each text that has an exact or
            near duplicate.
    """

    rows: DataFrame
    verdicts: Stored


def _group_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings
) -> _DuplicateGroups:
    keyed_df = documents.select(
        "doc_id", _text_key().alias("text_key"), text_or_empty().alias("text")
    )
    sketches_df = materialize(
        with_struct_fields(keyed_df, _sketch(similarity)).drop("text"), "sketches"
    )
    distinct_df = (
        sketches_df.filter("n_shingles > 0")
        .groupBy("text_key", "n_shingles", "sketch")
        .agg(expr("min(doc_id) AS first_id"), expr("count(*) AS copies"))
    )
    # Materialize the vertex IDs before use, so a task retry cannot change them.
    texts = materialize(
        distinct_df.withColumn("vertex", monotonically_increasing_id()), "texts"
    )
    contents_df = keyed_df.drop("doc_id")
    find_edges = partial(_find_edges_within_blocks, contents_df, texts, similarity)

    blocks, dense_nodes = chosen_path.build_trees(texts, similarity)
    if dense_nodes is not None:
        blocks = blocks.union(
            chosen_path.build_overlapping_blocks(dense_nodes, similarity)
        )
    components = connected_components(find_edges(blocks))
    if (
        dense_nodes is not None
        and (
            disconnected := chosen_path.find_disconnected_clusters(
                dense_nodes, components
            )
        ).count
    ):
        bounds_df = _with_overlap_bounds(
            contents_df, texts, similarity, disconnected.rows
        )
        outlier_blocks = chosen_path.outsider_blocks(bounds_df, similarity)
        candidate_blocks = blocking.prune_blocks(
            outlier_blocks, similarity.exact_threshold
        )
        extra_edges = Stored.of(find_edges(candidate_blocks), "links")
        if extra_edges.count:
            components = connected_components(extra_edges.rows.union(components.rows))
    return _DuplicateGroups(sketches_df, _build_dedup_decisions(texts, components))


def _build_dedup_decisions(texts: DataFrame, components: Stored) -> Stored:
    labelled_df = components.attach_to(texts.drop("sketch"), "vertex", "left")
    duplicates_df = labelled_df.filter(
        "component IS NOT NULL OR copies > 1"
    ).selectExpr(
        "text_key", "first_id", "copies", "nvl(component, vertex) AS component"
    )
    canonical_expr = expr(
        "min(struct(first_id IS NULL AS unnamed, first_id, text_key)) AS first"
    )
    canonical_texts = Stored.of(
        duplicates_df.groupBy("component").agg(canonical_expr), "first-texts"
    )
    decisions_df = canonical_texts.attach_to(duplicates_df, "component").selectExpr(
        "text_key",
        "first.first_id AS component_id",
        "text_key = first.text_key AS stays",
        "copies",
    )
    return Stored.of(decisions_df, "verdicts")


def _text_key() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _sketch(similarity: SimilaritySettings) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        tokens = shingle_sets.minwise_tokens(SKETCH_TOKENS, similarity.seed).astype(
            f"<u{TOKEN_BYTES}"
        )
        sketches = binary_array(
            tokens.ravel(), np.arange(len(texts) + 1) * SKETCH_TOKENS
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.sizes, sketches.cast(pa.binary())], ["n_shingles", "sketch"]
        )

    return text_udf(sketch_texts, "n_shingles long, sketch binary")("text")


def _with_overlap_bounds(
    contents_df: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    members_df: DataFrame,
) -> DataFrame:
    """Add each member's ``bitmap`` and ``n_shared``, its count of shingles shared with any other.

    Shingles are pre-aggregated map-side, so even the most frequent one does not become a hot key.
    """

    def preaggregate_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            shingles, min_vertex, max_vertex = shingle_sets.holders(
                batch["vertex"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "lowest": min_vertex,
                    "highest": max_vertex,
                }
            )

    def build_bitmaps(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        bitmaps = (
            parity_bitmap(shingle_sets.values[start:stop])
            for start, stop in pairwise(shingle_sets.offsets)
        )
        return pa.array(bitmaps, pa.binary())

    member_keys = Stored.of(
        texts.join(members_df, "vertex", "semi").select("text_key", "vertex"), "members"
    )
    member_texts_df = member_keys.attach_to(contents_df, "text_key").drop("text_key")
    partial_ranges_df = map_batches(
        member_texts_df,
        preaggregate_shingles,
        "shingle long, lowest long, highest long",
    )
    vertex_ranges_df = partial_ranges_df.groupBy("shingle").agg(
        expr("min(lowest) AS vertex"), expr("max(highest) AS highest")
    )
    unshared_counts_df = (
        vertex_ranges_df.filter("vertex = highest").groupBy("vertex").count()
    )
    shared_counts_df = members_df.join(unshared_counts_df, "vertex", "left").selectExpr(
        *members_df.columns, "n_shingles - nvl(count, 0) AS n_shared"
    )
    bitmaps_df = member_texts_df.select(
        "vertex", text_udf(build_bitmaps, "binary")("text").alias("bitmap")
    )
    return materialize(shared_counts_df.join(bitmaps_df.distinct(), "vertex"), "bounds")


def _find_edges_within_blocks(
    contents_df: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    blocks: DataFrame,
) -> DataFrame:
    """Return ``(vertex, other)`` edges that span the connected components within each block."""
    assignments = Stored.of(
        blocks.join(texts.select("vertex", "text_key"), "vertex"), "blocks"
    )
    if not assignments.count:
        return assignments.rows.selectExpr("vertex", "vertex AS other")
    candidates_df = _prefilter_by_keys(contents_df, assignments).dropDuplicates(
        ["text_key"]
    )
    block_texts_df = candidates_df.join(assignments.rows, "text_key").drop("text_key")
    sorted_df = repartition_by_keys(block_texts_df, "block").sortWithinPartitions(
        "block", "vertex"
    )
    compare = partial(_compare_blocks, similarity=similarity)
    return map_batches(sorted_df, compare, "vertex long, other long")


def _prefilter_by_keys(contents_df: DataFrame, assignments: Stored) -> DataFrame:
    """Keep the texts whose key is in ``assignments``, without shuffling the texts.

    If there are too many keys to broadcast, they are hashed into a single-hash Bloom filter sized
    to the broadcast limit, so the result may include a few false positives.
    """
    if assignments.is_small:
        return contents_df.join(
            broadcast(assignments.rows.select("text_key")), "text_key", "semi"
        )
    word_index = pmod(
        xxhash64("text_key"), lit(max(broadcast_capacity(contents_df.sparkSession), 1))
    )
    bit_mask = "shiftleft(1L, hash(text_key))"
    bitset_df = assignments.rows.groupBy(word_index.alias("word")).agg(
        expr(f"bit_or({bit_mask}) AS bits")
    )
    is_bit_set = (word_index == col("word")) & expr(f"(bits & {bit_mask}) != 0")
    return contents_df.join(broadcast(bitset_df), is_bit_set, "semi")


def _compare_blocks(batches: Batches, similarity: SimilaritySettings) -> Batches:
    threshold = similarity.exact_threshold
    for batch in slice_batches_by_group(batches, "block", "text"):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        block_starts = np.flatnonzero(is_run_start(batch["block"].to_numpy())).tolist()
        root_indices = [
            start + shingle_sets.part(start, stop).first_reachable(threshold)
            for start, stop in pairwise([*block_starts, len(batch)])
        ]
        vertices = batch["vertex"].to_numpy()
        root_vertices = vertices[np.concatenate(root_indices)]
        yield pa.record_batch({"vertex": vertices, "other": root_vertices}).filter(
            vertices != root_vertices
        )
