"""Tests for repetition metrics against a reference implementation and for quality rule thresholds."""

from __future__ import annotations

import random
from collections import Counter

from tallyhouse.llm import queries
from tallyhouse.llm.repetition import evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_words,
    get_reference_rows,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_chars = sum(map(len, words))

    def find_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        first_positions = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        starts = [
            start
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or start > first_positions[ngram])
        ]
        return {position for start in starts for position in range(start, start + n)}

    return (
        len(words),
        num_chars,
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(find_repeated_positions(3, True)),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)) if lines else 0.0,
        *(
            sum(len(words[position]) for position in find_repeated_positions(n, False))
            / max(num_chars, 1)
            for n in (4, 6, 8, 10)
        ),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "É#\t", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    rows = with_edge_case_rows(
        [*texts, " ".join(generate_words(rng, 300_000, vocabulary=40))]
    )
    metrics_df = evaluate_quality(table(spark, rows)).drop(
        "text", "base_failed", "kept"
    )
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_independently(spark):
    unique_words = [f"word{index:03}" for index in range(100)]
    cases = {
        "just long enough": (unique_words[:50], False, True),
        "too short": (unique_words[:49], True, False),
        "half of the words repeat": (
            unique_words[:75] + unique_words[:25],
            False,
            True,
        ),
        "more than half repeat": (unique_words[:74] + unique_words[:26], True, False),
        "a repeat of long words": (
            unique_words + [word * 9 for word in unique_words[:12]] * 2,
            False,
            False,
        ),
        "a repeated line": (unique_words + ["\n" + "x" * 800 + "\n"] * 2, False, False),
        "symbols": ([word + "#" for word in unique_words], False, False),
    }
    docs_df = table(
        spark,
        [(doc_id, " ".join(case[0])) for doc_id, case in enumerate(cases.values())],
    )
    quality_flags = (
        evaluate_quality(docs_df)
        .orderBy("doc_id")
        .select("base_failed", "kept")
        .collect()
    )
    assert dict(zip(cases, map(tuple, quality_flags))) == {
        name: case[1:] for name, case in cases.items()
    }
    assert sorted(row.doc_id for row in filter_by_quality(docs_df).collect()) == [0, 2]


def test_preserves_other_columns_and_runs_in_single_pass_without_shuffle(spark, sample):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    assert filter_by_quality(docs_df).columns == docs_df.columns
    for result_df in (evaluate_quality(docs_df), filter_by_quality(docs_df)):
        assert preserves_conflicting_columns(result_df.collect(), but=["kept"])
        plan = get_physical_plan(result_df)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality(table(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.repetition_quality(spark, sample).collect(),
        get_reference_rows("repetition_quality", sample),
    )
