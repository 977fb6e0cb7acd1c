"""Tests for rule-based PII seeds and for bootstrapping more identifiers from their shared contexts.

All addresses, numbers and keys in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.mentions import BASE_RULES, find_mentions
from tallyhouse.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpora import table, with_conflicting_columns, with_edge_case_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255",
    "256",
    "1.2.",
    "b.c",
    "😀",
    "4111 1111 ",
    "1111 1111",
]


def compute_expected_seeds(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def compute_luhn_checksum(value: str) -> int:
        weighted_digits = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(digit - 9 * (digit > 9) for digit in weighted_digits) % 10

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and compute_luhn_checksum(value) == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_discovered_spans(
    spark, texts: list[str], config: BootstrapConfig = BootstrapConfig()
) -> set[tuple[str, str]]:
    rows = find_personal_data(table(spark, enumerate(texts)), config).collect()
    return {
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in rows
        for span in spans
        if not span.seed
    }


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_seeds_match_reference_regexes(text):
    assert [
        mention[:3] for mention in find_mentions(text, BASE_RULES) if mention.kind
    ] == compute_expected_seeds(text)


def test_bootstrapping_discovers_identifiers_iteratively(spark):
    local_numbers = [f"555 01{number:02}" for number in range(20)]
    texts = [
        f"Please call us on +1 202 555 0{number} today." for number in range(100, 200)
    ]
    texts += [f"Or call us on {number}." for number in local_numbers] + [
        f"Fax: {number}" for number in local_numbers
    ]
    texts += [
        "Fax: 555-0199",
        "Order 77-31415 was sent",
        "Order +1 202 555 0100 was sent",
        "It cost 123456 in 2024.",
    ]
    first_iteration_spans = {("phone", number) for number in local_numbers}
    assert (
        collect_discovered_spans(spark, texts, BootstrapConfig(iterations=1))
        == first_iteration_spans
    )
    assert collect_discovered_spans(spark, texts) == first_iteration_spans | {
        ("phone", "555-0199")
    }


def test_duplicates_do_not_increase_pattern_support(spark):
    assert not collect_discovered_spans(
        spark, ["Call +1 202 555 0100"] * 500 + ["Call 555 0123"]
    )


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    long_texts = [
        "a1" * 200_000,
        "7" * 400_000,
        "1." * 200_000,
        "0" * 5000 + "1.2.3.4",
        "+1" + " " * 200_000,
    ]
    rows = with_edge_case_rows(
        ["😀 ann@example.org", "10.0.0.1", "4111-1111-1111-1111", *long_texts]
    )
    spans_df = find_personal_data(with_conflicting_columns(table(spark, rows)))
    span_counts = dict(
        zip([text for _, text in rows[:8]], [1, 1, 1, 0, 0, 50_000, 1, 0])
    )
    expected = [(doc_id, span_counts.get(text, 0)) for doc_id, text in rows]
    assert_same_rows(spans_df.selectExpr("doc_id", "size(spans)").collect(), expected)
    assert spans_df.where("doc_id = 0").first().spans == [(2, 17, "email", 1.0, True)]
    assert find_personal_data(table(spark, [])).isEmpty()


def test_query_hashes_and_preserves_base_spans(spark, large_sample):
    texts = dict(
        spark.read.parquet(f"{large_sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data_spans(spark, large_sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        seeds = compute_expected_seeds(texts[row.doc_id])
        serialized_seeds = ",".join(":".join(map(str, seed)) for seed in seeds)
        assert list(row[1:5]) == [
            sum(seed[0] == rule.kind for seed in seeds) for rule in BASE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_seeds.encode()
        ).hexdigest() and row.spans.startswith(serialized_seeds)
    assert any("identifier:" in row.spans for row in rows)
