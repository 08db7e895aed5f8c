"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.lookup import lookup
from closebell.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of an edge list to its `root`, the smallest node in its connected component.

    Roots themselves have no output row. The number of iterations is logarithmic in the path
    length. Each iteration uses only joins and aggregations: adjacency lists are never collected,
    and the edges of a high-degree node are distributed across tasks.
    """
    src_col, dst_col = edges.columns
    directed = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    current_edges = materialize(directed.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    joined = lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "node",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], "root", "inner")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_lower)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_lower) AND count(*) > 1 AS chain"))
        .filter("chain")
        .isEmpty()
    )
