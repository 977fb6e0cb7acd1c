"""Quality filters that measure repetition within a document (based on Rae et al., 2021)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.columns import unpack_row, pack_row
from tallyhouse.llm.words import RaggedArray, Words, mix64, struct_array, make_text_udf

_SYMBOLS = b"#*$%&|<>"
_BASE_NGRAM = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    The first two are the base rules. Coverage is the fraction of characters in lines or n-grams
    that occurred earlier in the same text; ``max_ngram_coverage`` maps each n-gram length to its limit.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.35, 6: 0.3, 8: 0.275, 10: 0.25}
    )

    def __post_init__(self) -> None:
        if any(length < 1 for length in self.max_ngram_coverage):
            raise ValueError("An n-gram has at least one word.")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each ``text``, overwriting input columns of the same name.

    Words are split on ASCII whitespace and are case-sensitive. The columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur at least twice, including the first occurrence;
    - ``base_failed``: the text is too short, or too many of its words are in repeated trigrams;
    - ``kept``: the text passes all ``rules``;
    - ``line_coverage`` and ``coverage_<n>gram``, as described in :class:`QualityRules`.

    Each row is evaluated independently and in full, without a shuffle, so duplicate rows get identical
    results and empty input yields empty output. A null text is treated as empty: all its metrics are 0.
    """
    with_metrics = docs.select(pack_row(), _compute_metrics(rules).alias("measures"))
    metrics = col("measures")
    counts = {name: metrics[name] for name in _COUNT_COLUMNS}
    coverages = {name: metrics[name] for name in _coverage_limits(rules)}
    flags = {
        "base_failed": _fails_base_rules(metrics, rules),
        "kept": _passes_rules(metrics, rules),
    }
    return unpack_row(with_metrics, **counts, **flags, **coverages)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    with_metrics = docs.select(pack_row(), _compute_metrics(rules).alias("measures"))
    return unpack_row(with_metrics.where(_passes_rules(col("measures"), rules)))


def _coverage_limits(rules: QualityRules) -> dict[str, float]:
    ngram_limits = {
        f"coverage_{length}gram": limit
        for length, limit in sorted(rules.max_ngram_coverage.items())
    }
    return {"line_coverage": rules.max_line_coverage, **ngram_limits}


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    return (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )


def _passes_rules(metrics: Column, rules: QualityRules) -> Column:
    passes = ~_fails_base_rules(metrics, rules) & (
        metrics["n_symbols"] <= rules.max_symbols_per_word * metrics["n_words"]
    )
    for name, limit in _coverage_limits(rules).items():
        passes &= metrics[name] <= limit
    return passes


def _compute_metrics(rules: QualityRules) -> Column:
    fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in _coverage_limits(rules)),
    ]
    return make_text_udf(
        partial(_measure, lengths=sorted(rules.max_ngram_coverage)), ", ".join(fields)
    )("text")


def _measure(texts: pa.StringArray, lengths: Sequence[int]) -> pa.StructArray:
    words = Words.of(texts)
    word_ids = words.ids
    word_lengths = words.lengths()
    word_chars = word_ids.total(word_lengths)

    coverages = {}
    starts = np.arange(len(word_lengths))
    for length in sorted({_BASE_NGRAM, *lengths}):
        starts = starts[starts + length <= word_ids.bounds[word_ids.owners[starts] + 1]]
        seen_before, has_duplicate = _repeats(
            words.ngram_hashes(starts, length) + mix64(word_ids.owners[starts])
        )
        if length == _BASE_NGRAM:
            n_repeat_words = word_ids.total(
                _coverage_mask(starts[has_duplicate], length, len(word_lengths))
            )
        if length in lengths:
            covered_chars = word_ids.total(
                word_lengths
                * _coverage_mask(starts[seen_before], length, len(word_lengths))
            )
            coverages[f"coverage_{length}gram"] = covered_chars / np.maximum(
                word_chars, 1
            )
        # A longer n-gram can only repeat if its prefix does.
        starts = starts[has_duplicate]

    n_dup_lines, line_coverage = _measure_duplicate_lines(texts)
    text_bytes = RaggedArray.of_bytes(texts)
    return struct_array(
        n_words=word_ids.sizes,
        word_chars=word_chars,
        n_symbols=text_bytes.total(
            np.isin(np.arange(256), list(_SYMBOLS))[text_bytes.values]
        ),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        line_coverage=line_coverage,
        **coverages,
    )


def _measure_duplicate_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count and character coverage of lines that repeat an earlier one, ignoring blank lines."""
    lines = Words.of_parts(pc.split_pattern(texts, "\n"))
    line_ids = lines.ids
    non_blank = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)[
        line_ids.values
    ]
    seen_before, _ = _repeats(line_ids.owners * len(lines.distinct) + line_ids.values)
    line_lengths = lines.lengths() * non_blank
    return line_ids.total(seen_before & non_blank), line_ids.total(
        line_lengths * seen_before
    ) / np.maximum(line_ids.total(line_lengths), 1)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occurred earlier, and keys that occur more than once."""
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    indices = np.arange(len(keys))
    first_indices = np.full(len(counts), len(keys))
    np.minimum.at(first_indices, group_ids, indices)
    return indices > first_indices[group_ids], counts[group_ids] > 1


def _coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by ``length``-word windows at ``starts``, which must be distinct."""
    deltas = np.zeros(n_words + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1]) > 0
