"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and each iteration roughly halves the length of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tallyhouse.operators.lookup import lookup
from tallyhouse.runtime import materialize


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    The roots themselves get no row.
    """
    edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        edges = materialize(edges.filter("node <> root").distinct(), "links")
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its minimum neighbour, if that is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, "root", min_neighbours).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum neighbour."""
    return lookup(edges, "node", _get_min_neighbours(edges)).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    is_unconverged = expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("member").agg(is_unconverged).filter("unsettled").isEmpty()
