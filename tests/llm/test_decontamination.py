"""Tests that containment search matches a brute-force comparison of all documents and benchmark items."""

from __future__ import annotations

import random
import re
import string

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    ContainmentSearch,
    ExcerptConfig,
    find_contamination,
    remove_contaminated,
)
from tests.llm.corpora import (
    apply_random_edits,
    preserves_conflicting_columns,
    split_lowercase_words,
    generate_words,
    make_shingles,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan


def compute_expected_matches(docs, items) -> list[tuple]:
    def make_shingle_set(text: str | None) -> frozenset:
        return frozenset(
            make_shingles(
                split_lowercase_words(
                    re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
                ),
                5,
            )
        )

    item_sets = {(item_id, make_shingle_set(text)) for item_id, text in items}
    return [
        (
            doc_id,
            item_id,
            len(item_set & doc_set),
            len(item_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in (
            (doc_id, make_shingle_set(text)) for doc_id, text in docs
        )
        for item_id, item_set in item_sets
        if item_set and 5 * len(item_set & doc_set) >= 4 * len(item_set)
    ]


@pytest.fixture(scope="module")
def planted():
    """Return documents and the variable-length items they embed verbatim, edited, uppercased or in distant halves."""
    rng = random.Random(2)
    items = [generate_words(rng, size) for size in [*range(3, 70), 130, 400]]
    texts = []
    for item in items:
        midpoint = len(item) // 2
        edited = apply_random_edits(rng, item, rng.randrange(1, 3), ["other"])
        uppercased = [f'"{word.upper()}!"' for word in item]
        for passage in (
            item,
            edited,
            uppercased,
            [*item[:midpoint], *generate_words(rng, 900), *item[midpoint:]],
        ):
            texts.append(
                " ".join(
                    [
                        *generate_words(rng, rng.randrange(300)),
                        *passage,
                        *generate_words(rng, 40),
                    ]
                )
            )
    texts += [
        " ".join([*generate_words(rng, 200_000), *items[10], *items[50]]),
        " ".join(items[0]),
    ]
    return with_edge_case_rows(texts[::-1]), with_edge_case_rows(
        map(" ".join, items[::-1])
    )


@pytest.mark.parametrize(
    "search",
    [ContainmentSearch(), ContainmentSearch(index_bytes=20_000)],
    ids=["one", "blocks"],
)
def test_contamination_matches_brute_force(spark, planted, search):
    docs_df = with_conflicting_columns(table(spark, planted[0]))
    items_df = table(spark, planted[1], "item_id", "text")
    expected = compute_expected_matches(*planted)
    assert 150 < len(expected) < len(planted[0])
    assert_same_rows(find_contamination(docs_df, items_df, search).collect(), expected)
    clean_rows = remove_contaminated(docs_df, items_df, search).collect()
    assert preserves_conflicting_columns(clean_rows)
    contaminated = {
        match[0]
        for match in compute_expected_matches(
            enumerate(text for _, text in planted[0]), planted[1]
        )
    }
    assert_same_rows(
        [row[:2] for row in clean_rows],
        [row for i, row in enumerate(planted[0]) if i not in contaminated],
    )


@pytest.mark.parametrize(
    "search",
    [ContainmentSearch(), ContainmentSearch(index_bytes=700)],
    ids=["small", "large"],
)
def test_line_and_passage_matches_require_minimum_length(spark, search):
    words = [f"q{index}" for index in range(60)]
    item = "\n".join(map(" ".join, [words[:7], words[7:15], words[15:]]))
    too_short = [words[:7], words[20:32], [*words[20:29], "gap", *words[25:33]]]
    matching = [
        words[7:15],
        words[10:23],
        words[47:],
        [f"{word.upper()},\n" for word in words[20:33]],
    ]
    docs_df = table(
        spark,
        enumerate(
            " ".join(["before", *excerpt, "after"])
            for excerpt in [*too_short, *matching]
        ),
    )
    clean_df = remove_contaminated(
        docs_df,
        table(spark, [(None, item), (2, None)], "item_id", "text"),
        search,
        ExcerptConfig(),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(
        range(len(too_short))
    )


def test_benchmark_exceeding_index_size_is_not_collected(spark, monkeypatch):
    rng = random.Random(3)
    items = [(item_id, " ".join(generate_words(rng, 30))) for item_id in range(40)]
    rows = [(1, f"before {items[7][1]} after"), (2, "nothing here")]
    search = ContainmentSearch(index_bytes=5000)
    docs_df, collected_tables = table(spark, rows), []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    matches_df = find_contamination(
        docs_df, table(spark, items, "item_id", "text"), search
    )
    assert_same_rows(matches_df.collect(), compute_expected_matches(rows, items))
    assert (
        sum(arrow_table.nbytes for arrow_table in collected_tables)
        <= search.index_bytes
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "one two three four five six")]
    assert find_contamination(
        table(spark, []), table(spark, rows, "item_id", "text")
    ).isEmpty()
    assert find_contamination(
        table(spark, [(1, None)]), table(spark, rows, "item_id", "text")
    ).isEmpty()
    assert (
        remove_contaminated(
            table(spark, rows), table(spark, [], "item_id", "text")
        ).collect()
        == rows
    )


def test_query_runs_in_single_pass_without_shuffle(spark, sample):
    docs, items = (
        [row[:2] for row in spark.read.parquet(f"{sample}/{name}.parquet").collect()]
        for name in ("documents", "benchmark")
    )
    matches_df = queries.benchmark_contamination(spark, sample)
    assert_same_rows(matches_df.collect(), compute_expected_matches(docs, items))
    assert get_physical_plan(matches_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(matches_df)
