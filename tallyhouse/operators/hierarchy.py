"""Resolve ancestors in a parent-child hierarchy of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import lookup_join


def ancestor_chains(nodes_df: DataFrame) -> DataFrame:
    """Return ``id``, ``chain`` and ``cyclic`` for nodes with ``id``, ``name`` and ``parent_id`` columns.

    ``chain`` lists the node followed by each of its ancestors once, as (id, name) structs. A missing
    parent ends the chain. ``cyclic`` flags a chain that runs into a cycle and never reaches a root.

    Uses pointer jumping: each iteration appends the chain of the next unvisited ancestor, doubling the
    distance covered, so a depth of d takes about log2(d) joins.
    """
    chains_df = nodes_df.selectExpr(
        "id",
        "array(struct(id, name)) AS chain",
        "parent_id AS next_id",
        "false AS cyclic",
    )
    while True:
        ancestors_df = chains_df.selectExpr(
            "id AS next_id",
            "chain AS rest",
            "next_id AS after_id",
            "cyclic AS rest_cyclic",
        )
        has_cycle = "coalesce(rest_cyclic OR arrays_overlap(chain, rest), false)"
        chains_df = pin(
            lookup_join(chains_df, ancestors_df, ["next_id"], "left").selectExpr(
                "id",
                "coalesce(array_union(chain, rest), chain) AS chain",
                f"IF({has_cycle}, NULL, after_id) AS next_id",
                f"cyclic OR {has_cycle} AS cyclic",
            )
        )
        if chains_df.where("next_id IS NOT NULL").isEmpty():
            return chains_df.drop("next_id")
