"""Tests that the class-based bigram model has exact counts, gives valid probabilities and learns useful classes."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.class_model import ClassBigramModel, ModelConfig
from tallyhouse.llm.word_classes import best_class, log_likelihood
from tests.llm.corpora import (
    split_lowercase_words,
    generate_words,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.metrics import task_metrics
from tests.support import assert_same_rows, settings

SMALL_MODEL_SHAPE = ModelConfig(
    classes=5, single_words=12, ending_groups=7, passes=2, common_words=20
)


def tokenize(text: str | None) -> list[str]:
    return [*split_lowercase_words(text), ""]


def compute_expected_scores(
    model: ClassBigramModel, train_rows: list, rows: list
) -> list[tuple]:
    token_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    words = sorted(
        {token for _, text in [*train_rows, *rows] for token in tokenize(text)}
    )
    class_of = dict(zip(words, model.classes(words)))
    transitions = Counter(
        pairwise(
            [
                0,
                *(
                    class_of[token]
                    for _, text in train_rows
                    for token in tokenize(text)
                ),
            ]
        )
    )
    class_counts = Counter(class_of[token] for token in token_counts.elements())
    vocab_sizes = Counter(map(class_of.get, token_counts))

    def compute_probability(prev_token: str, token: str) -> float:
        prev_class = class_of[prev_token]
        token_class = class_of[token]
        p_class = (transitions[prev_class, token_class] + 1) / (
            class_counts[prev_class] + SMALL_MODEL_SHAPE.classes
        )
        return (
            p_class
            * (token_counts[token] + 1)
            / (class_counts[token_class] + vocab_sizes[token_class] + 1)
        )

    smoothed_total = token_counts.total() + len(token_counts) + 1
    results = []
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        unigram_score = math.fsum(
            math.log10((token_counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = math.fsum(
            math.log10(compute_probability(*bigram))
            for bigram in pairwise(["", *tokens])
        )
        num_known = sum(token in token_counts for token in tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                num_known,
                unigram_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )
    return results


@pytest.mark.parametrize(
    "learned", [0, 30, 1000], ids=["from nothing", "from some", "from all"]
)
def test_scores_match_reference_implementation(spark, learned):
    rng = random.Random(6)
    texts = [
        " ".join(generate_words(rng, size, 400)).title()
        for size in [*range(1, 50), 50_000]
    ]
    rows = with_edge_case_rows(texts)
    model = ClassBigramModel.fit(table(spark, rows[:learned]), SMALL_MODEL_SHAPE)
    scored_rows = model.score(with_conflicting_columns(table(spark, rows))).collect()
    assert_same_rows(scored_rows, compute_expected_scores(model, rows[:learned], rows))
    assert model.score(table(spark, [])).isEmpty()


@pytest.mark.parametrize("limit", [None, "64"], ids=["unset", "chosen"])
def test_arrow_batch_limit_is_preserved_and_does_not_affect_scores(spark, limit):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    rng = random.Random(7)
    rows = [(size, " ".join(generate_words(rng, size, 400))) for size in range(1, 40)]
    with settings(spark, {config_key: limit} if limit else {}):
        model = ClassBigramModel.fit(table(spark, rows), SMALL_MODEL_SHAPE)
        assert_same_rows(
            model.score(table(spark, rows)).collect(),
            compute_expected_scores(model, rows, rows),
        )
        assert spark.conf.get(config_key, None) == limit


def test_best_class_maximizes_log_likelihood():
    rng = np.random.default_rng(0)
    for _ in range(40):
        token_ids, class_of = rng.integers(0, 9, 120), np.array(
            [0, *rng.integers(1, 4, 8)]
        )
        bigrams = np.zeros((9, 9))
        np.add.at(bigrams, (token_ids, np.roll(token_ids, -1)), 1)
        assignments = [
            np.eye(4)[[*class_of[:-1], target_class]] for target_class in range(4)
        ]
        class_bigrams = [
            assignment.T @ bigrams @ assignment for assignment in assignments
        ]
        fixed_assignments = assignments[0][:-1]
        context = (
            bigrams[-1, :-1] @ fixed_assignments,
            bigrams[:-1, -1] @ fixed_assignments,
            bigrams[-1, -1],
        )
        chosen_class = best_class(class_bigrams[class_of[-1]], class_of[-1], *context)
        assert log_likelihood(class_bigrams[chosen_class]) == pytest.approx(
            max(map(log_likelihood, class_bigrams[1:]))
        )


def test_exchange_clustering_finds_parts_of_speech(spark):
    rng = random.Random(8)
    pos_groups = [
        ["the", "a", "this"],
        ["cat", "dog", "bird", "fish", "fox"],
        ["sleeps", "eats", "runs", "waits"],
    ]
    texts = [
        " ".join(rng.choice(words) for words in pos_groups * 3) for _ in range(300)
    ]
    model = ClassBigramModel.fit(
        table(spark, enumerate(texts)), replace(SMALL_MODEL_SHAPE, classes=4, passes=8)
    )
    assigned_classes = [set(model.classes(words)) for words in pos_groups]
    assert sorted(map(sorted, assigned_classes)) == [[1], [2], [3]]


def test_frequent_words_are_clustered_individually(spark):
    words = [f"w{index:04}ing" for index in range(5200)]
    texts = [" ".join(words)] * 20 + ["seldom"] * 19
    model = ClassBigramModel.fit(table(spark, enumerate(texts)), ModelConfig(passes=1))
    assert len(set(model.classes(words[-100:]))) > 1
    assert sorted(row.word for row in model.own_units.collect()) == words


def test_single_words_outside_lexicon_keep_classes_and_scores(spark):
    rng = random.Random(9)
    rows = with_edge_case_rows(
        " ".join(generate_words(rng, size, 60)) for size in range(1, 50)
    )
    configs = [
        replace(SMALL_MODEL_SHAPE, single_words=None, common_words=size)
        for size in (5, 1000)
    ]
    join_model, broadcast_model = (
        ClassBigramModel.fit(table(spark, rows), config) for config in configs
    )
    assert (
        broadcast_model.lexicon.has_all_single_words
        and not join_model.lexicon.has_all_single_words
    )
    assert join_model.class_of.tolist() == broadcast_model.class_of.tolist()
    assert_same_rows(
        join_model.score(table(spark, rows)).collect(),
        compute_expected_scores(broadcast_model, rows, rows),
    )


def test_bigrams_and_rare_words_do_not_shuffle_one_row_per_token(spark, tmp_path):
    rng = random.Random(10)
    words = (
        [f"w{index}" for index in range(3000)] * 10
        + ["long" * 20] * 90
        + ["common"] * 60
        + ["usual"] * 30
    )
    rng.shuffle(words)
    rows = [(1, " ".join(words))]
    with task_metrics(spark, tmp_path) as metrics:
        model = ClassBigramModel.fit(
            table(spark, rows),
            replace(SMALL_MODEL_SHAPE, ending_groups=1000, common_words=1),
        )
    assert metrics.shuffled_rows < len(words) / 2
    assert_same_rows(
        model.score(table(spark, rows)).collect(),
        compute_expected_scores(model, rows, rows),
    )


def test_query_holds_out_one_seventh_and_beats_unigram_baseline(spark, sample):
    scored_rows = queries.class_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scored_rows
    )
    train_rows, holdout_rows = (
        [row for row in scored_rows if row.held_out == flag] for flag in (False, True)
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert sum(row.score for row in holdout_rows) > sum(
        row.base_score for row in holdout_rows
    )
