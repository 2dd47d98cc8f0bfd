"""Graph traversal over catalog objects, to any depth, in a logarithmic number of iterations.

Each iteration is checkpointed to the shared directory to truncate lineage and avoid recomputation.
Only the final result is retained there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from fieldgauge.frames import join_skewed_aggregate
from fieldgauge.workspace import ScratchSpace


def find_nearest_marked_ancestors(nodes_df: DataFrame) -> DataFrame:
    """From each ``node``, follow ``parent`` links to the first node that is ``marked``.

    Returns node, target and hops for the nodes that reach one; a marked node is its own target.
    Uses pointer jumping, which doubles the distance covered in each iteration. If an iteration
    finds no new target, none exists farther away, so the search also terminates on cycles.
    """
    is_marked = col("marked")
    pointers_df = nodes_df.filter(is_marked | col("parent").isNotNull()).select(
        "node",
        when(is_marked, col("node")).otherwise(col("parent")).alias("target"),
        when(is_marked, 0).otherwise(1).alias("hops"),
        is_marked.alias("arrived"),
    )
    previous_resolved_count = 0
    with ScratchSpace(nodes_df.sparkSession, "pointers") as scratch:
        while True:
            pointers_df, resolved_count = scratch.store_counting(
                pointers_df, col("arrived")
            )
            if resolved_count == previous_resolved_count:
                return scratch.keep(pointers_df.filter("arrived").drop("arrived"))
            previous_resolved_count = resolved_count
            next_pointers_df = pointers_df.toDF(
                "target", "next_target", "next_hops", "next_arrived"
            )
            advanced_df = (
                pointers_df.filter("NOT arrived")
                .join(next_pointers_df, "target")
                .selectExpr("node", "next_target", "hops + next_hops", "next_arrived")
            )
            pointers_df = pointers_df.filter("arrived").union(advanced_df)


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with ``component``, its smallest connected node.

    The smallest node of each component is omitted from the result. Edges are moved towards smaller
    nodes until they form stars, following Liu and Tarjan, "Simple Concurrent Labeling Algorithms
    for Connected Components" (2019). The edge count never grows, and neighbours are aggregated with
    ``min`` rather than collected, so very large components are handled safely.
    """
    edges_df = _canonicalize_edges(edge_list_df.toDF("one", "other")).withColumn(
        "moved", lit(True)
    )
    with ScratchSpace(edge_list_df.sparkSession, "components") as scratch:
        while True:
            edges_df, moved_count = scratch.store_counting(edges_df, col("moved"))
            if not moved_count:
                return scratch.keep(
                    edges_df.selectExpr("high AS node", "low AS component")
                )
            edges_df = _move_edges_to_parents(edges_df)


def _canonicalize_edges(edges_df: DataFrame, *extra_columns: str) -> DataFrame:
    return edges_df.filter("one <> other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low", *extra_columns
    )


def _move_edges_to_parents(edges_df: DataFrame) -> DataFrame:
    """Move each edge up one level; a node's parent is the minimum of itself and its neighbours.

    An edge to a parent is redirected to the grandparent. Other edges move to their endpoints' parents.
    """
    parents_df = edges_df.groupBy("high").agg(F.min("low"))
    joined_df = join_skewed_aggregate(
        edges_df, parents_df.toDF("high", "high_parent"), "high"
    )
    joined_df = join_skewed_aggregate(
        joined_df, parents_df.toDF("low", "low_parent"), "low", "left"
    )
    endpoints_df = joined_df.selectExpr(
        "if(low = high_parent, high, high_parent) AS one",
        "coalesce(low_parent, low) AS other",
        "low <> high_parent OR low_parent IS NOT NULL AS moved",
    )
    return (
        _canonicalize_edges(endpoints_df, "moved")
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
