"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step is a min aggregation, which supports map-side combining, and a join that splits hot keys.
Adjacency lists are never collected, and the number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable id.

    The smallest node of each component is omitted from the result.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = edges.where("node != parent")
    while True:
        edges = materialise(_small_star(edges), "component-edges")
        if _has_converged(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _large_star(edges)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every component is a star, meaning that each child node has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, true AS is_child), (parent AS id, false AS is_child)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS crooked"))
        .where("crooked")
        .count()
        == 0
    )
