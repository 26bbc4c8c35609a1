"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and long chains collapse in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.skew import join_lookup
from quotelake.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge table with its `component`, the minimum reachable node.

    Edges are undirected, and self-loops are ignored.
    """
    ordered_pairs = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    with Scratch(edges.sparkSession, "components") as scratch:
        directed_edges = scratch.keep(ordered_pairs.filter("node != other").distinct())
        while not _is_star_forest(directed_edges):
            directed_edges = _small_star(_large_star(directed_edges, scratch), scratch)
        roots = directed_edges.select("other", "other").toDF("node", "other").distinct()
        return materialize(directed_edges.union(roots).toDF("node", "component"))


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node is a leaf with a single outgoing edge or a root with only incoming edges."""
    endpoints = directed_edges.selectExpr(
        "stack(2, node, 1, other, 0) AS (node, points)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("max(points) = 1 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _min_neighbours(directed_edges: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.keep(
        directed_edges.groupBy("node").agg(F.min("other").alias("least"))
    )


def _large_star(directed_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(directed_edges, scratch).toDF("other", "least")
    joined = join_lookup(directed_edges, min_neighbours, ["other"], "left")
    return scratch.keep(
        joined.selectExpr("node", "coalesce(least, other) AS other").distinct()
    )


def _small_star(directed_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _min_neighbours(directed_edges, scratch)
    new_edges = (
        join_lookup(directed_edges, min_neighbours, ["node"])
        .filter("other != least")
        .select("other", "least")
    )
    return scratch.keep(
        new_edges.union(min_neighbours).toDF("node", "other").distinct()
    )
