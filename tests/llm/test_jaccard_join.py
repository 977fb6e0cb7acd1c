"""Tests that the Jaccard join finds exactly the same pairs and groups as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard_join import (
    remove_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.llm.segment_search import find_candidate_pairs
from tallyhouse.llm.segments import CONTENT_SCHEMA, Similarity
from tallyhouse.llm.words import make_text_udf
from tallyhouse.operators.execution import materialize_as_table
from tests.llm.corpora import (
    apply_random_edits,
    preserves_conflicting_columns,
    split_lowercase_words,
    generate_words,
    make_shingles,
    get_reference_rows,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_as_dict

SIMILARITIES = [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)]


def generate_near_duplicates(similarity: Similarity) -> list[str]:
    """Generate texts of varying length, each with variants above and below the similarity threshold."""
    rng, texts = random.Random(similarity.percent), []
    for size in [
        *range(1, 32),
        40,
        41,
        44,
        62,
        63,
        66,
        93,
        95,
        99,
        140,
        145,
        210,
        215,
        1100,
    ]:
        variants, edit_words = [generate_words(rng, size, 300)], generate_words(rng, 3)
        edit_limit = 2 + size * (100 - similarity.percent) // (
            150 * similarity.shingle_words
        )
        for _ in range(12):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randrange(edit_limit), edit_words
                )
            )
        variants += [
            variants[0][: size * percent // 100]
            for percent in range(similarity.percent - 1, 100, 4)
        ]
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def compute_expected_pairs(
    texts: list, similarity: Similarity
) -> tuple[list[set], dict[tuple[int, int], float]]:
    shingles = [
        make_shingles(split_lowercase_words(text), similarity.shingle_words)
        for text in texts
    ]
    return shingles, {
        (a, b): overlap / len(shingles[a] | shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= similarity.percent * len(shingles[a] | shingles[b])
    }


@pytest.mark.parametrize("similarity", SIMILARITIES, ids=str)
def test_finds_all_similar_pairs(spark, similarity):
    texts = generate_near_duplicates(similarity)
    shingles, edges = compute_expected_pairs(texts, similarity)
    representatives = {
        i: shingles.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingles)
    }
    pairs_df, membership_df = find_similar_pairs(
        table(spark, enumerate(texts)), similarity, lane_size=3
    )
    expected = [
        (a, b, score)
        for (a, b), score in edges.items()
        if representatives[a] == a and representatives[b] == b
    ]
    assert len(expected) > 150
    assert_same_rows(pairs_df.collect(), expected)
    assert (
        collect_as_dict(membership_df, "doc_id", "representative_id") == representatives
    )


@pytest.mark.parametrize("similarity", [*SIMILARITIES, Similarity(2, 100)], ids=str)
def test_groups_are_connected_components_of_similar_pairs(spark, similarity):
    rows = with_edge_case_rows([*generate_near_duplicates(similarity), "Two WORDS"])
    shingles, edges = compute_expected_pairs([text for _, text in rows], similarity)
    groups = [{i} for i in range(len(rows))]
    for a, b in edges:
        merged = groups[a] | groups[b]
        for member in merged:
            groups[member] = merged
    doc_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    expected = [
        (row[0], len(shingles[i]), min(doc_ids[i], default=None), len(groups[i]))
        for i, row in enumerate(rows)
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    assert_same_rows(
        find_near_duplicate_groups(docs_df, similarity, lane_size=2).collect(), expected
    )


def test_keeps_one_row_per_large_group_of_exact_or_near_duplicates(spark):
    rng = random.Random(5)
    base_words = generate_words(rng, 200)
    duplicate_text = " ".join(generate_words(rng, 80))
    long_text = " ".join(generate_words(rng, 100_000))
    rows = [
        (i, " ".join(apply_random_edits(rng, base_words, 1, generate_words(rng, 9))))
        for i in range(10, 2000)
    ]
    rows += [(i % 7 + 3000, duplicate_text) for i in range(2000)]
    rows += [
        (None, duplicate_text),
        (4, long_text),
        (3, f"{long_text} more"),
        (5, None),
        (5, None),
        (6, "alone"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduped_rows := deduped_df.collect()
    )
    assert sorted(row.doc_id for row in deduped_rows) == [3, 5, 5, 6, 10, 3000]


def test_long_texts_just_below_threshold_are_not_paired_with_group_members(spark):
    rng = random.Random(11)
    similarity = Similarity(3, 90)
    original = generate_words(rng, 6000)

    def replace_span(words: list[str], length: int) -> list[str]:
        start = rng.randrange(len(words) - length)
        return [*words[:start], *generate_words(rng, length), *words[start + length :]]

    # A text of this length still meets the similarity threshold with up to 313 consecutive words replaced.
    near_miss = replace_span(original, 330)
    texts = [("0", replace_span(original, 1)) for _ in range(40)] + [
        ("1", replace_span(near_miss, 1)) for _ in range(40)
    ]
    texts += [(str(label), replace_span(original, 330)) for label in range(2, 42)]
    texts.append(("42", replace_span(original, 300)))
    rows = [(node, label, " ".join(words)) for node, (label, words) in enumerate(texts)]
    docs_df = table(spark, rows, "node", "label", "text")
    content = make_text_udf(similarity.contents, CONTENT_SCHEMA)("text").alias(
        "content"
    )
    shingle_sets_df = docs_df.select("node", col("label").cast("long"), content).select(
        "node", "label", "content.*"
    )

    pairs = find_candidate_pairs(
        materialize_as_table(shingle_sets_df), similarity, lane_size=8
    ).collect()
    assert len(pairs) == 40
    assert {frozenset(pair) for pair in pairs} == {
        frozenset((member, len(texts) - 1)) for member in range(40)
    }


def test_empty_input_returns_empty_result(spark):
    assert (
        find_near_duplicate_groups(table(spark, [])).isEmpty()
        and remove_near_duplicates(table(spark, [])).isEmpty()
    )


def test_connected_components_handles_long_path_and_star_graphs(spark):
    nodes = random.Random(7).sample(range(1000), 1000)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], node) for node in nodes[400:]),
    ]
    roots = collect_as_dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        "node",
        "root",
    )
    assert roots == {
        node: min(group)
        for group in (nodes[:400], nodes[400:])
        for node in group
        if node != min(group)
    }


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.near_duplicates(spark, sample).collect(),
        get_reference_rows("near_duplicates", sample),
    )
