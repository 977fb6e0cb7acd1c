"""Tests for line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from tallyhouse.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    apply_random_edits,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_as_dict


def within_one_edit(first: str, second: str) -> bool:
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


def compute_expected_cleaned_docs(docs_df, min_chars: int) -> list[tuple]:
    sorted_rows = docs_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).collect()
    seen, results = [], {}
    for doc_id, text in dict.fromkeys(sorted_rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            near_duplicates = (
                other
                for other in seen
                if min(len(line), len(other)) >= min_chars
                and within_one_edit(line, other)
            )
            if not split_words(line) or not (line in seen or any(near_duplicates)):
                retained_lines.append(line)
            seen += [line] * bool(split_words(line))
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[tuple(row)] for row in sorted_rows]


@pytest.mark.parametrize("min_chars", [2, 10])
def test_matches_brute_force_pairwise_comparison(spark, min_chars):
    rng = random.Random(min_chars)
    alphabet = "aab é😀"
    base_lines = [
        rng.choices(alphabet, k=size) for size in [*range(1, 40), 100, 101, 500]
    ]
    texts = [
        "\n".join(
            "".join(
                apply_random_edits(
                    rng, rng.choice(base_lines), rng.randrange(3), alphabet
                )
            )
            for _ in range(12)
        )
        for _ in range(80)
    ]
    docs_df = table(spark, with_edge_case_rows(texts))
    assert_same_rows(
        remove_repeated_lines(docs_df, min_chars).collect(),
        compute_expected_cleaned_docs(docs_df, min_chars),
    )


def test_detects_single_edit_at_every_position(spark):
    line = "abcdefghijklmnopqrstuvwxyz0123456"
    near_duplicates = [
        line[:position] + inserted + line[position + num_deleted :]
        for position in range(len(line) + 1)
        for num_deleted, inserted in ((1, "#"), (0, "#"), (1, ""))
    ]
    transposed_line = "ba" + line[2:-2] + "65"
    cleaned_df = remove_repeated_lines(
        table(spark, [(1, line), (2, "\n".join([*near_duplicates, transposed_line]))])
    )
    assert collect_as_dict(cleaned_df, "doc_id", "text") == {
        1: line,
        2: transposed_line,
    }


def test_deduplicates_very_long_lines_and_common_boilerplate(spark):
    long_line = "".join(random.Random(3).choices("abcdefgh ", k=300_000))
    rows = [(0, long_line), (1, long_line[:200_000] + long_line[200_001:])]
    rows += [
        (doc_id, f"{doc_id}\n\nAll rights reserved{chr(doc_id)}")
        for doc_id in range(100, 3000)
    ]
    cleaned_texts = collect_as_dict(
        remove_repeated_lines(table(spark, rows)), "doc_id", "text"
    )
    assert cleaned_texts == {0: long_line, 1: "", 100: rows[2][1]} | {
        doc_id: f"{doc_id}\n" for doc_id in range(101, 3000)
    }


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(1, "a\na")]).withColumn("n_lines", lit("mine"))
    )
    rows = remove_repeated_lines(docs_df).collect()
    assert preserves_conflicting_columns(rows) and (rows[0].text, rows[0].n_lines) == (
        "a",
        2,
    )
    assert remove_repeated_lines(table(spark, [])).isEmpty()
