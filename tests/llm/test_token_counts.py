"""Tests that token counts match the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import sys
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import (
    DEFAULT_TOKENIZER,
    BytePairEncoding,
    count_tokens,
    tokenizer_file,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan

FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "12",
    "é",
    "?!",
    "\x1c",
    "\x85",
    "\xa0",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def count():
    return BytePairEncoding.read(tokenizer_file(DEFAULT_TOKENIZER)).counter()


@settings(max_examples=500, deadline=None)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_counts_match_reference_tokenizer_for_arbitrary_text(count, by_library, text):
    assert count(text) == by_library(text)


def test_counts_match_reference_tokenizer_across_unicode_blocks(count, by_library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 97),
    ]
    for batch in batched(map(chr, code_points), 16):
        text = "".join(f"a{char}'s {char}1 {char}. \n{char}\n\n" for char in batch)
        assert count(text) == by_library(text), batch


def test_handles_edge_case_rows_and_flags_documents_over_token_limit(spark, by_library):
    rows = with_edge_case_rows(
        [" the" * 1024, " the" * 1025, "a<|endoftext|> b", "ab" * 100_000]
    )
    counts_df = count_tokens(with_conflicting_columns(table(spark, rows)))
    expected = [
        (doc_id, len((text or "").encode()), by_library(text), by_library(text) > 1024)
        for doc_id, text in rows
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect(),
        expected,
    )
    assert preserves_conflicting_columns(counts_df.collect())
    assert count_tokens(table(spark, [])).isEmpty()


def test_query_tokenizes_each_document_once(spark, sample, by_library):
    counts_df = queries.token_counts(spark, sample)
    doc_rows = spark.read.parquet(f"{sample}/documents.parquet").collect()
    expected = [(row.doc_id, by_library(row.text)) for row in doc_rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens").collect(), expected)
    assert get_physical_plan(counts_df).count("token_count(") == 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding.read(tokenizer_file("word_bpe_49k.json"))
