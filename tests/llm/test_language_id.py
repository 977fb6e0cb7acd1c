"""Tests for lattice marginalization over all segmentations and language ID accuracy on held-out text."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.lattice import Lattice, PieceTrie
from tests.llm.corpora import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_as_dict, get_physical_plan

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aab",
    b" aba",
    b"b ",
    b"\xc3",
    b"\xa9",
    b"\xa9a",
]
WORDS = ["a", "abaab", "bbb", "éab", "aabaabab"]
COLUMNS = ("doc_id", "text", "lang")


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


def test_lattice_matches_brute_force_segmentation():
    trie = PieceTrie.of(PIECES)
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(trie.size), 3).T)
    lattice = Lattice.of(pa.array(WORDS), trie)
    frequencies = np.arange(1, len(WORDS) + 1)
    expected_counts = np.zeros(trie.size)
    for word, frequency, actual in zip(
        WORDS, frequencies, lattice.log_likelihoods(log_probs)
    ):
        weighted_paths = [
            (path, np.exp(log_probs[path].sum(0)))
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        total = sum(weight for _, weight in weighted_paths)
        assert actual == pytest.approx(np.log(total))
        for path, weight in weighted_paths:
            np.add.at(expected_counts, path, frequency * weight[0] / total[0])
    assert lattice.expected_counts(log_probs[:, 0], frequencies) == pytest.approx(
        expected_counts
    )


def test_predict_handles_edge_case_rows(spark):
    training_rows = [
        (1, "the weather is fine", "en"),
        (2, "погода хорошая", "ru"),
        (3, None, "fr"),
        (4, "words", None),
    ]
    model = LanguageIdentifier.fit(
        table(spark, training_rows * 2, *COLUMNS), documents_per_language=1
    )
    rows = with_edge_case_rows(
        ["THE WEATHER", "ПОГОДА", "12 + 3!", "the fine weather " * 50_000]
    )
    predictions = model.predict(with_conflicting_columns(table(spark, rows))).collect()
    assert (
        model.languages == ["en", "ru"]
        and len(predictions) == len(rows)
        and preserves_conflicting_columns(predictions)
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages and 0.5 <= row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )
    lang_by_text = {row.text: row.lang_pred for row in predictions}
    assert [lang_by_text[text] for _, text in rows[:4]] == ["en", "ru", "und", "en"]
    assert model.predict(table(spark, [])).isEmpty()


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs_df = table(spark, [(1, "same text", "b"), (2, "same text", "a")], *COLUMNS)
    prediction = LanguageIdentifier.fit(docs_df, iterations=0).predict(docs_df).first()
    assert prediction.lang_pred == "a" and math.isclose(prediction.score, 0.5)
    assert LanguageIdentifier.fit(docs_df.limit(0)).predict(docs_df).first()[-2:] == (
        "und",
        0,
    )


def test_query_is_accurate_on_holdout_set(spark, sample):
    labels = collect_as_dict(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "lang"
    )
    result_df = queries.languages(spark, sample)
    predictions = result_df.collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert get_physical_plan(result_df).count(
        "in_chunks("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
