"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.llm.frames import aggregate_for_skew_join
from signalwatch.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node of its component as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. The smallest node of a
    component has no output row. Each step is a per-node minimum followed by a join, so the
    neighbours of a high-degree node are never collected in one task. A chain of n nodes converges
    in about log n iterations.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _min_parent_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_for_skew_join(
        edges, "node", F.min("parent").alias("least")
    ).withColumnRenamed("node", join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_parent_per_node(edges, "parent"), "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return edges.join(_min_parent_per_node(edges, "node"), "node").selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (end, is_child)")
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
