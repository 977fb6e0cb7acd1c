"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import lookup_join, summarize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``pairs_df(a, b)``. A component's root is its smallest node.

    The iteration count is roughly logarithmic in the longest path length. Iterations never increase the
    edge count or collect a node's adjacency list, and each result is materialized in shared storage.
    """
    edges_df = materialize_as_table(
        pairs_df.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize_as_table(_small_star(_large_star(edges_df)))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, has_root)"
    )
    return (
        summarize(endpoints_df, ["end"], tangled="bool_or(has_root) AND count(*) > 1")
        .where("tangled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its smaller endpoint."""
    min_neighbour_df = summarize(
        edges_df, ["node"], lowest="min(root)"
    ).withColumnRenamed("node", "root")
    return lookup_join(edges_df, min_neighbour_df, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = summarize(edges_df, ["node"], lowest="min(root)")
    redirected_df = lookup_join(edges_df, min_neighbour_df, ["node"]).selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
    return redirected_df.distinct()
