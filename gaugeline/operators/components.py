"""Compute the connected components of a graph from its edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.joins import salted_join
from gaugeline.storage import materialize


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and no node is both a child and a parent."""
    node_roles = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    violates_star = F.expr("sum(is_child) > 0 AND count(*) > 1 AS is_tangled")
    return node_roles.groupBy("node").agg(violates_star).filter("is_tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(min(parent), node) AS least")
    )
    return salted_join(edges, min_neighbours, ["node"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to a smaller ``parent``, map each child to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of iterations
    is logarithmic in the length of the longest chain, and adjacency lists are never collected.
    """
    edges = edges.filter("node != parent").select("node", "parent").distinct()
    while not _is_forest_of_stars(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, node, parent, parent, node) AS (node, parent)"
        )
        large_star = _with_min_neighbour(symmetric_edges).filter("parent > node")
        edges = materialize(
            large_star.selectExpr("parent AS node", "least AS parent").distinct()
        )
        small_star = _with_min_neighbour(edges).selectExpr(
            "stack(2, node, least, parent, least) AS (node, parent)"
        )
        edges = materialize(small_star.filter("node != parent").distinct())
    return edges
