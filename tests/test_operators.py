"""Test the generic operators against brute-force reference results."""

from __future__ import annotations

import random
import re

import pytest

from tallyhouse.operators.execution import run_concurrently
from tallyhouse.operators.hierarchy import ancestor_chains
from tallyhouse.operators.ranking import dense_ranks, number_rows, top_rows
from tallyhouse.operators.relational import (
    constant_rows,
    latest_by,
    filter_to_key_range,
)
from tests.support import collect_as_dict, settings

MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_number_rows_follows_sort_order_across_partitions(spark, size):
    df = spark.range(size, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS lead", "string(id) AS text"
    )
    with settings(spark, MANY_PARTITIONS):
        numbered = number_rows(df, "n", ["lead", "text"], after=100).collect()
    assert [
        row.n for row in sorted(numbered, key=lambda row: (row.lead, row.text))
    ] == list(range(101, 101 + size))


def test_number_rows_sorts_strings_by_code_point(spark):
    texts = ["b", "B", "a10", "a9", "😀", "～", "é", ""]
    numbered_df = number_rows(
        constant_rows(spark, ({"text": text} for text in texts), "text string"),
        "n",
        ["text"],
    )
    assert collect_as_dict(numbered_df, "n", "text") == dict(
        enumerate(sorted(texts), start=1)
    )


def test_dense_ranks_ranks_ties_equally_and_nulls_last(spark):
    rng = random.Random(3)
    rows = [
        {
            "kind": rng.choice("ab"),
            "id": index,
            "x": rng.randint(-40, 40),
            "y": rng.choice([None, 0.0, 0.0, 0.5, -1.0]),
        }
        for index in range(1500)
    ]
    rows.append({"kind": "alone", "id": 0, "x": 1, "y": None})
    with settings(spark, MANY_PARTITIONS):
        df = constant_rows(
            spark, rows, "kind string, id int, x decimal(28,4), y double"
        )
        ranked = dense_ranks(df, "kind", "id", {"x_rank": "x", "y_rank": "y"}).collect()

    assert len(ranked) == len(rows)
    for measure in "xy":
        values = {
            kind: {row[measure] for row in rows if row["kind"] == kind} - {None}
            for kind in ("a", "b", "alone")
        }
        for row in ranked:
            higher_values = [
                value
                for value in values[row.kind]
                if row[measure] is None or value > row[measure]
            ]
            assert row[f"{measure}_rank"] == len(higher_values) + 1


def test_top_rows_breaks_ties_by_name(spark):
    df = spark.range(100).selectExpr(
        "id % 2 AS side", "id div 10 AS score", "string(id) AS name"
    )
    assert collect_as_dict(top_rows(df, 3, "score", ["name"]), "rank", "name") == {
        1: "90",
        2: "91",
        3: "92",
    }
    top_per_group_df = top_rows(df, 2, "score", ["name"], ["side"])
    assert collect_as_dict(top_per_group_df, "name", "rank") == {
        "90": 1,
        "92": 2,
        "91": 1,
        "93": 2,
    }


def test_latest_by_returns_entire_latest_row_including_nulls(spark):
    rows = [
        {"k": 1, "day": 1, "n": 9, "v": "oldest"},
        {"k": 1, "day": 2, "n": 1, "v": "old"},
        {"k": 1, "day": 2, "n": 2},
    ]
    latest_df = latest_by(
        constant_rows(spark, rows, "k int, day int, n int, v string"),
        ["k"],
        ["day", "n"],
    )
    assert latest_df.collect() == [(1, 2, 2, None)]


def test_filter_to_key_range_keeps_rows_between_min_and_max_key(spark):
    df = spark.range(100)
    assert [
        row.id
        for row in filter_to_key_range(df, df.where("id IN (41, 44)"), "id").collect()
    ] == [41, 42, 43, 44]
    assert filter_to_key_range(df, df.limit(0), "id").isEmpty()


def test_ancestor_chains_handles_deep_hierarchies_and_cycles(spark):
    parents = {f"deep{index}": f"deep{index - 1}" for index in range(140)}
    parents |= {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "tip": "tail",
        "root": None,
    }
    nodes = (
        {"id": node, "name": "same", "parent_id": parent}
        for node, parent in parents.items()
    )
    chains = ancestor_chains(
        constant_rows(spark, nodes, "id string, name string, parent_id string")
    ).collect()

    assert len(chains) == len(parents)
    for row in chains:
        visited, node = [], row.id
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        assert ([ancestor.id for ancestor in row.chain], row.cyclic) == (
            visited,
            node in visited,
        )


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "nightly")
    try:
        assert run_concurrently(
            spark, {"seen": lambda: sc.getLocalProperty("purpose")}
        ) == {"seen": "nightly"}
    finally:
        sc.setLocalProperty("purpose", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
