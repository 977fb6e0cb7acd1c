"""Tests that temperature mixing meets its targets and sampling fills each quota without exceeding it."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_words,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows

COLUMNS = ("doc_id", "text", "source")
MAX_LENGTH = 30


def collect_source_weights(
    spark, target: MixTarget, token_counts=(90_000, 9_000, 900, 100)
) -> list:
    sources_df = spark.createDataFrame(
        [(count,) for count in token_counts], "tokens long"
    )
    return compute_source_weights(sources_df, target).orderBy("tokens").collect()


def entropy(sources: list) -> float:
    return -sum(
        source.weight * math.log(source.weight) for source in sources
    ) / math.log(len(sources))


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(4)
    sources = ["web"] * 3000 + ["books"] * 600 + [None] * 300
    return [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, MAX_LENGTH))), source)
        for doc_id, source in enumerate(sources)
    ]


def test_exponent_converges_to_target_entropy(spark):
    sources = collect_source_weights(spark, MixTarget(entropy=0.7, max_epochs=math.inf))
    assert 0.7 <= entropy(sources) < 0.7 + 1e-6
    assert sources[1].weight / sources[0].weight == pytest.approx(
        9 ** sources[0].exponent
    )
    assert sum(source.weight for source in sources) == pytest.approx(1)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    sources = collect_source_weights(spark, MixTarget(entropy=0.99, max_epochs=3))
    assert sources[0].quota == 300 and entropy(sources) < 0.5


def test_handles_entropy_bounds_and_rejects_infeasible_budget(spark):
    assert [
        source.quota for source in collect_source_weights(spark, MixTarget(entropy=0))
    ] == [100, 900, 9_000, 90_000]
    assert [
        source.quota
        for source in collect_source_weights(spark, MixTarget(entropy=1, budget=400))
    ] == [100] * 4
    with pytest.raises(ValueError, match="epochs"):
        collect_source_weights(spark, MixTarget(budget=400_001))


def test_sampling_fills_quotas_evenly(spark, skewed):
    target, tokens_by_source = MixTarget(), Counter()
    for _, text, source in skewed:
        tokens_by_source[source] += len(split_words(text))
    quotas = {
        source.tokens: source.quota
        for source in collect_source_weights(spark, target, tokens_by_source.values())
    }
    sampled_rows = mix_sources(table(spark, skewed, *COLUMNS), target).collect()
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    sample_counts = Counter(row.doc_id for row in sampled_rows)
    for source, total in tokens_by_source.items():
        source_rows, quota = [
            row for row in sampled_rows if row.source == source
        ], quotas[total]
        assert (
            quota - MAX_LENGTH
            < sum(len(split_words(row.text)) for row in source_rows)
            <= quota
        )
        assert {sample_counts[row[0]] for row in skewed if row[2] == source} == {
            quota // total,
            quota // total + 1,
        }
        assert sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        ) == pytest.approx(quota / 2, rel=0.1)
    block_orders = [
        [
            row.block
            for row in sorted(source_rows, key=lambda row: row.position)
            if row.epoch == epoch
        ]
        for epoch in (0, 1)
    ]
    assert (
        sorted(block_orders[0]) == sorted(block_orders[1])
        and block_orders[0] != block_orders[1]
    )


def test_sampling_depends_on_seed_not_partitioning(spark, skewed):
    def collect_sample(docs_df, seed: int) -> set:
        return set(
            mix_sources(docs_df, seed=seed)
            .select("doc_id", "epoch", "position")
            .collect()
        )

    docs_df = table(spark, skewed, *COLUMNS)
    assert (
        collect_sample(docs_df.repartition(7), 1)
        == collect_sample(docs_df, 1)
        != collect_sample(docs_df, 2)
    )


def test_single_source_is_sampled_once_excluding_rows_without_tokens(spark):
    rows = [(*row, "only") for row in with_edge_case_rows(["a b", "c", "d e f"])]
    sampled_rows = mix_sources(
        with_conflicting_columns(table(spark, rows, *COLUMNS))
    ).collect()
    assert preserves_conflicting_columns(sampled_rows)
    expected = [(*row, len(split_words(row[1]))) for row in rows if split_words(row[1])]
    assert_same_rows([(*row[:3], row.n_tokens) for row in sampled_rows], expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "web")]], ids=["no rows", "no tokens"]
)
def test_input_without_tokens_returns_empty_result(spark, rows):
    assert mix_sources(table(spark, rows, *COLUMNS)).isEmpty()
