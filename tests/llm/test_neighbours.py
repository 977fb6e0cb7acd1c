"""Tests that packed bigram counts are exact for any partitioning and produce few shuffle rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.neighbours import (
    AFTER,
    BEFORE,
    BLOCKS_SCHEMA,
    BigramLayout,
    Neighbours,
)


@pytest.mark.parametrize(
    "tokens_per_lane", [300, 1 << 20], ids=["many lanes", "one lane"]
)
def test_neighbours_match_reference_bigram_counts(spark, tokens_per_lane):
    left_ids, right_ids = np.random.default_rng(1).zipf(1.3, (2, 4000)) % 70_000
    layout = BigramLayout(70_000, len(left_ids), tokens_per_lane)
    block_batches = [
        layout.blocks(left_ids[start::8], right_ids[start::8]) for start in range(8)
    ]
    block_batches.append(
        layout.blocks(left_ids[:700], right_ids[:700], np.full(700, -1))
    )
    assert max(map(len, block_batches)) <= layout.lanes

    adjacency_table = Neighbours.of(
        spark.createDataFrame(pa.Table.from_batches(block_batches), BLOCKS_SCHEMA),
        layout,
    ).table.toArrow()
    for direction, id_arrays in (
        (AFTER, (left_ids, right_ids)),
        (BEFORE, (right_ids, left_ids)),
    ):
        actual = []
        for batch in adjacency_table.to_batches(max_chunksize=7):
            neighbours, counts = layout.read(batch, direction)
            actual += zip(
                zip(batch["unit"].to_numpy()[neighbours.owners], neighbours.values),
                counts,
            )
        assert sorted(actual) == sorted(
            Counter(zip(*(ids[700:] for ids in id_arrays))).items()
        )


def test_counts_do_not_overflow_32_bits():
    layout = BigramLayout(2, 1 << 33, 1)
    block = layout.blocks(np.array([1]), np.array([1]), np.array([1 << 30]))
    (adjacency_batch,) = layout.lists(iter([block] * 8))
    assert layout.read(adjacency_batch, AFTER)[1].tolist() == [1 << 33]
