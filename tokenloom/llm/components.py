"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, xxhash64

from tokenloom.llm.frames import Stored

# A fixed vertex ordering contracts a star in two passes. Periodic reordering shortens long paths.
_PASSES_PER_ORDER = 2


def connected_components(edges_df: DataFrame) -> Stored:
    """Return ``(vertex, component)`` for every vertex in the edge list ``(vertex, other)``.

    In each pass, every vertex is labelled with the lowest-ranked vertex among itself and its
    neighbours, and vertices with the same label are merged. The graph shrinks geometrically and is
    materialized after each pass. Each component is identified by one of its vertex ids.
    """
    edges = Stored.of(edges_df.select("vertex", "other"), "links")
    label_history = []
    while edges.count:
        order_seed = len(label_history) // _PASSES_PER_ORDER
        rank = xxhash64("name", lit(order_seed)) if order_seed else col("name")
        endpoints = array("vertex", "other")
        candidates_df = edges.rows.select("*", explode(endpoints).alias("name"))
        candidates_df = candidates_df.select(explode(endpoints).alias("vertex"), "name")
        min_label = min_by("name", rank).alias("name")
        labels = Stored.of(candidates_df.groupBy("vertex").agg(min_label), "names")
        labelled_df = labels.attach_to(edges.rows, "vertex")
        labelled_df = labels.renamed("other", "other_name").attach_to(
            labelled_df, "other"
        )
        contracted_df = labelled_df.filter("name != other_name").selectExpr(
            "greatest(name, other_name) AS vertex", "least(name, other_name) AS other"
        )
        edges = Stored.of(contracted_df.distinct(), "links")
        label_history.append(labels)

    final_labels = label_history.pop() if label_history else edges
    for labels in reversed(label_history):
        joined_df = final_labels.renamed("name", "last_name").attach_to(
            labels.rows, "name", "left"
        )
        final_labels = Stored.of(
            joined_df.selectExpr("vertex", "nvl(last_name, name) AS name"), "names"
        )
    return final_labels.renamed("vertex", "component")
