"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.operators.skew import join_lookup
from casecast.sources.files import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_lookup(edges, _min_parents(edges), ["node"])
    return joined.select(
        new_child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    joined = join_lookup(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("parent", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_child").alias("is_child")
    )
    return degrees.filter(F.col("is_child") & (F.col("degree") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node in its component.

    Roots have no output row. Nodes may be of any orderable type. Every step is materialized, so losing an executor
    recomputes at most one step.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        for step in (_small_star, _large_star):
            edges = materialize(step(edges), "edges")
    return edges.withColumnRenamed("parent", "root")
