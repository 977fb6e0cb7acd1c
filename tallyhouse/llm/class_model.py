"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Each text is tokenized into ASCII-lowercased words followed by an end token. Words that reach a minimum
count are clustered individually. Rarer words have too few contexts for that and are clustered in suffix
buckets, which also assigns a class to unseen words. A "unit" is either an individual word or a suffix bucket.

Both factors use add-one smoothing, and each class reserves one slot for unknown words. Counts and units are
exact for every word: those of the most frequent words are broadcast, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, inline_outer, octet_length

from tallyhouse.llm.bloom import bloom_filtered_join
from tallyhouse.llm.neighbours import BLOCKS_SCHEMA, BigramLayout, Neighbours
from tallyhouse.llm.word_classes import BOUNDARY, cluster_units
from tallyhouse.llm.words import (
    RaggedArray,
    Words,
    iter_chunks,
    mix64,
    struct_array,
    make_text_udf,
)
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import (
    with_columns,
    lookup_join,
    summarize,
    union_all,
)
from tallyhouse.session import apply_defaults

_CHUNK_BYTES = 4 << 20
# Several copies of each Arrow batch are held off-heap. At this size a batch nearly always fits in one chunk.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES // 2)
}
_SUFFIX_BYTES = 3
# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""
# Lexicon words must be short, and frequent enough that at most 2**22 candidates need to be ranked.
_COMMON_WORD_BYTES = 64
_COMMON_WORD_SHARE = 2.0**-22
# An out-of-lexicon word, the ``previous`` word if also out of lexicon, and the preceding, suffix and following units.
_RARE_TOKENS_SCHEMA = "array<struct<word: string, previous: string, before: long, ending: long, after: long>>"


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. ``common_words`` caps the number of broadcast words and does not affect scores.

    Words seen at least ``min_count`` times are clustered individually; ``single_words`` limits this to the top N.
    """

    classes: int = 64
    single_words: int | None = None
    ending_groups: int = 1000
    passes: int = 8
    common_words: int = 1 << 18
    min_count: int = 20

    def __post_init__(self) -> None:
        if (
            self.classes < 2
            or self.ending_groups < 1
            or min(self.single_words or 0, self.common_words) < 0
        ):
            raise ValueError(
                f"Need two classes, one ending group, and no negative number of words: {self}"
            )


@dataclass(frozen=True)
class _Lexicon:
    """The end token and most frequent ``words``, with their ``counts`` and word unit IDs (``own``, -1 if none).

    Unit IDs are ordered: the end token, the model's ``single_words`` by descending count, then the suffix buckets.
    """

    shape: ModelConfig
    single_words: int
    words: pa.StringArray
    counts: np.ndarray
    own: np.ndarray

    @property
    def unit_count(self) -> int:
        return 1 + self.single_words + self.shape.ending_groups

    @property
    def has_all_single_words(self) -> bool:
        return np.count_nonzero(self.own > BOUNDARY) == self.single_words

    def positions(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if absent."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def units(self, words: pa.StringArray, positions: np.ndarray) -> np.ndarray:
        """Return the unit IDs of the words at these :meth:`positions`, falling back to their suffix buckets."""
        return self.or_endings(words, np.where(positions >= 0, self.own[positions], -1))

    def or_endings(self, words: pa.StringArray, word_units: np.ndarray) -> np.ndarray:
        """Return ``word_units`` with each -1 replaced by the unit ID of the word's suffix bucket."""
        word_bytes = RaggedArray.of_bytes(words)
        suffixes = np.zeros(len(words), np.int64)
        for offset in range(1, _SUFFIX_BYTES + 1):
            in_bounds = word_bytes.sizes >= offset
            suffixes[in_bounds] = (
                suffixes[in_bounds] << 8
                | word_bytes.values[word_bytes.bounds[1:][in_bounds] - offset]
            )
        suffix_units = (
            1
            + self.single_words
            + (mix64(suffixes) % self.shape.ending_groups).astype(np.int64)
        )
        return np.where(word_units >= 0, word_units, suffix_units)


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. ``vocabulary(word, count)`` and ``own_units(word, own)`` are tables in shared storage.

    ``class_of`` holds a small integer class ID per unit; all other state has a fixed size.
    ``steps[a, b]`` is the log10 probability of transitioning from class ``a`` to ``b`` and emitting an unknown word.
    A known word is ``count + 1`` times as likely as an unknown one.
    """

    vocabulary: DataFrame
    own_units: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    class_of: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, config: ModelConfig = ModelConfig()
    ) -> ClassBigramModel:
        """Fit on each row's full ``text``. Nulls are treated as empty text, duplicates count, and empty input is valid."""
        texts = docs_df.select("text")
        partial_counts_df = texts.mapInArrow(_count_words, "word string, count long")
        with _limit_arrow_batch_size(docs_df.sparkSession):
            vocab_df = materialize_as_table(
                summarize(partial_counts_df, ["word"], count="sum(count)")
            )
        token_count, vocab_size, end_token_count = summarize(
            vocab_df,
            tokens="coalesce(sum(count), 0)",
            words="count(*)",
            ends=f"coalesce(sum(count) FILTER (WHERE word = '{_END_TOKEN}'), 0)",
        ).first()
        word_units_df = _assign_word_units(vocab_df, config)
        lexicon = _build_lexicon(
            vocab_df, word_units_df, config, token_count, end_token_count
        )
        with _limit_arrow_batch_size(docs_df.sparkSession):
            neighbours = _count_unit_neighbours(
                texts, lexicon, word_units_df, token_count
            )
            unit_to_class, bigram_counts = cluster_units(
                neighbours, config.classes, config.passes
            )
        transition_probs = (bigram_counts + 1) / (
            bigram_counts.sum(1, keepdims=True) + config.classes
        )
        smoothed_totals = (
            bigram_counts.sum(0)
            + _count_words_per_class(vocab_df, word_units_df, lexicon, unit_to_class)
            + 1
        )
        return cls(
            vocab_df,
            word_units_df,
            token_count,
            vocab_size,
            lexicon,
            unit_to_class,
            np.log10(transition_probs / smoothed_totals),
        )

    def classes(self, words: list[str]) -> list[int]:
        """Return the class ID of each word. Words must already be lowercase."""
        word_to_unit = dict(self.own_units.where(col("word").isin(words)).collect())
        word_units = np.array(
            [
                word_to_unit.get(word, -1) if word != _END_TOKEN else BOUNDARY
                for word in words
            ],
            np.int64,
        )
        return self.class_of[
            self.lexicon.or_endings(pa.array(words, pa.string()), word_units)
        ].tolist()

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each row of ``docs_df(doc_id, text)``; other columns are ignored.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the log10
        probability under add-one unigrams), ``score`` (under this model) and ``perplexity`` (per token).
        Null or empty text is scored as a single end token. Rows are scored independently, so IDs may be
        null or duplicated. Empty input produces an empty result.
        """
        lexicon = self.lexicon
        unit_to_class = self.class_of
        log_probs = self.steps

        def compute_partial_scores(texts: pa.StringArray) -> pa.StructArray:
            tokens = _tokenize(texts)
            ranks, units = _lookup_ranks_and_units(tokens, lexicon)
            counts = np.where(ranks >= 0, lexicon.counts[ranks], 0)
            return struct_array(
                n_tokens=tokens.ids.sizes,
                known=tokens.ids.total(counts > 0),
                log_counts=tokens.ids.total(np.log10(counts + 1)),
                log_steps=tokens.ids.total(
                    log_probs[
                        unit_to_class[_previous_units(units)], unit_to_class[units]
                    ]
                ),
                rare=_extract_rare_tokens(tokens, ranks, units),
            )

        def lookup_log_probs(first_units: pa.Array, second_units: pa.Array) -> pa.Array:
            return pa.array(
                log_probs[
                    unit_to_class[first_units.to_numpy()],
                    unit_to_class[second_units.to_numpy()],
                ]
            )

        schema = f"n_tokens long, known long, log_counts double, log_steps double, rare {_RARE_TOKENS_SCHEMA}"
        partial_df = docs_df.select(
            "doc_id",
            make_text_udf(compute_partial_scores, schema, _CHUNK_BYTES)("text").alias(
                "sums"
            ),
        )
        with _limit_arrow_batch_size(docs_df.sparkSession):
            partial_df = materialize_as_table(
                partial_df.selectExpr(
                    "monotonically_increasing_id() AS row_id", "doc_id", "sums.*"
                )
            )
        rare_words_df = lookup_join(
            partial_df.selectExpr("row_id", "explode(rare.word) AS word"),
            self.vocabulary,
            ["word"],
        )
        rare_totals_df = summarize(
            rare_words_df,
            ["row_id"],
            rare_known="count(*)",
            rare_logs="sum(log10(count + 1))",
        )
        totals_df = with_columns(
            partial_df.join(rare_totals_df, ["row_id"], "left"),
            log_counts="log_counts + coalesce(rare_logs, 0)",
        )
        if not lexicon.has_all_single_words:
            corrections_df = _compute_bigram_corrections(
                partial_df.selectExpr("row_id", "inline(rare)"),
                lexicon,
                self.own_units,
                "row_id",
            )
            corrections_df = corrections_df.withColumn(
                "step", arrow_udf(lookup_log_probs, "double")("first", "second")
            )
            corrections_df = summarize(
                corrections_df, ["row_id"], change="sum(count * step)"
            )
            totals_df = with_columns(
                totals_df.join(corrections_df, ["row_id"], "left"),
                log_steps="log_steps + coalesce(change, 0)",
            )
        scored_df = totals_df.selectExpr(
            "doc_id",
            "n_tokens",
            "known + coalesce(rare_known, 0) AS n_known",
            f"log_counts - n_tokens * {math.log10(self.tokens + self.distinct_tokens + 1)!r}D AS base_score",
            "log_counts + log_steps AS score",
        )
        return with_columns(scored_df, perplexity="pow(10, -score / n_tokens)")


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    applied_conf = apply_defaults(spark, _ARROW_BATCH_CONF)
    try:
        yield
    finally:
        for key in applied_conf:
            spark.conf.unset(key)


def _tokenize(texts: pa.StringArray) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    token_ids = np.insert(words.ids.values, words.ids.bounds[1:], len(words.distinct))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])]),
        RaggedArray.of_sizes(token_ids, words.ids.sizes + 1),
    )


def _previous_units(units: np.ndarray) -> np.ndarray:
    """Return the unit preceding each token. Each text's end token also serves as the next text's start token."""
    return np.concatenate([[BOUNDARY], units])[:-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(_tokenize, iter_chunks(batch["text"], _CHUNK_BYTES)):
            yield pa.record_batch(
                {"word": tokens.distinct, "count": tokens.frequencies()}
            )


def _assign_word_units(vocab_df: DataFrame, config: ModelConfig) -> DataFrame:
    """Assign a unit ID (column ``own``) to each individually clustered word."""
    frequent_df = vocab_df.where(
        (col("count") >= config.min_count) & (col("word") != _END_TOKEN)
    )
    ranked_df = number_rows(frequent_df, "own", [desc("count"), "word"]).select(
        "word", "own"
    )
    return materialize_as_table(
        ranked_df
        if config.single_words is None
        else ranked_df.where(col("own") <= config.single_words)
    )


def _build_lexicon(
    vocab_df: DataFrame,
    word_units_df: DataFrame,
    config: ModelConfig,
    token_count: int,
    end_token_count: int,
) -> _Lexicon:
    is_frequent = col("count") >= token_count * _COMMON_WORD_SHARE
    eligible_df = vocab_df.where(
        is_frequent & octet_length("word").between(1, _COMMON_WORD_BYTES)
    )
    ranked_df = lookup_join(eligible_df, word_units_df, ["word"], "left").orderBy(
        desc("count"), "word"
    )
    top_words = ranked_df.limit(config.common_words).toArrow()
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN]), top_words["word"].cast(pa.string()).combine_chunks()]
    )
    word_units = np.concatenate([[BOUNDARY], top_words["own"].fill_null(-1).to_numpy()])
    return _Lexicon(
        config,
        word_units_df.count(),
        words,
        np.concatenate([[end_token_count], top_words["count"].to_numpy()]),
        word_units,
    )


def _lookup_ranks_and_units(
    tokens: Words, lexicon: _Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's lexicon index (-1 if absent) and its unit ID based on the lexicon alone."""
    positions = lexicon.positions(tokens.distinct)
    return (
        positions[tokens.ids.values],
        lexicon.units(tokens.distinct, positions)[tokens.ids.values],
    )


def _extract_rare_tokens(
    tokens: Words, ranks: np.ndarray, units: np.ndarray
) -> pa.ListArray:
    """Return each text's out-of-lexicon tokens. The first token's predecessor wraps around to the final end token."""
    rare_positions = RaggedArray(np.arange(len(units)), tokens.ids.bounds).where(
        ranks < 0
    )
    token_ids = tokens.ids.values
    positions = rare_positions.values
    rare_tokens = struct_array(
        word=tokens.distinct.take(token_ids[positions]),
        previous=tokens.distinct.take(
            pa.array(token_ids[positions - 1], mask=ranks[positions - 1] >= 0)
        ),
        before=units[positions - 1],
        ending=units[positions],
        after=units[positions + 1],
    )
    return pa.ListArray.from_arrays(rare_positions.bounds.astype(np.int32), rare_tokens)


def _compute_bigram_corrections(
    rare_df: DataFrame,
    lexicon: _Lexicon,
    word_units_df: DataFrame,
    *passthrough_cols: str,
) -> DataFrame:
    """Return bigram count deltas ``(first, second, count)`` that reassign rare tokens from suffix buckets to word units.

    A bigram's first unit is replaced before its second, so the deltas sum correctly even when both are replaced.
    Only individually clustered words too long or infrequent for the lexicon need this; other tokens skip the shuffle.
    """
    missing_df = word_units_df.where(
        f"own > {lexicon.own.max()} OR octet_length(word) > {_COMMON_WORD_BYTES}"
    )
    reassigned_df = lookup_join(
        bloom_filtered_join(rare_df, missing_df, "word"),
        missing_df.toDF("previous", "own_before"),
        ["previous"],
        "left",
    )
    reassigned_df = with_columns(reassigned_df, before="coalesce(own_before, before)")
    deltas_expr = "stack(4, ending, after, -1L, own, after, 1L, before, ending, -1L, before, own, 1L)"
    return reassigned_df.selectExpr(
        *passthrough_cols, f"{deltas_expr} AS (first, second, count)"
    )


def _count_unit_neighbours(
    texts: DataFrame, lexicon: _Lexicon, word_units_df: DataFrame, token_count: int
) -> Neighbours:
    layout = BigramLayout(lexicon.unit_count, token_count)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in map(_tokenize, iter_chunks(batch["text"], _CHUNK_BYTES)):
                _, units = _lookup_ranks_and_units(tokens, lexicon)
                yield layout.blocks(_previous_units(units), units)

    def build_correction_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield layout.blocks(
                *(batch[name].to_numpy() for name in ("first", "second", "count"))
            )

    def find_rare_tokens(chunk: pa.StringArray) -> pa.ListArray:
        tokens = _tokenize(chunk)
        return _extract_rare_tokens(tokens, *_lookup_ranks_and_units(tokens, lexicon))

    block_dfs = [texts.mapInArrow(count_bigrams, BLOCKS_SCHEMA)]
    if not lexicon.has_all_single_words:
        rare_df = texts.select(
            inline_outer(
                make_text_udf(find_rare_tokens, _RARE_TOKENS_SCHEMA, _CHUNK_BYTES)(
                    "text"
                )
            )
        )
        block_dfs.append(
            _compute_bigram_corrections(rare_df, lexicon, word_units_df).mapInArrow(
                build_correction_blocks, BLOCKS_SCHEMA
            )
        )
    return Neighbours.of(union_all(block_dfs), layout)


def _count_words_per_class(
    vocab_df: DataFrame,
    word_units_df: DataFrame,
    lexicon: _Lexicon,
    unit_to_class: np.ndarray,
) -> np.ndarray:
    def lookup_word_classes(words: pa.Array, word_units: pa.Array) -> pa.Array:
        units = lexicon.or_endings(
            words.cast(pa.string()), word_units.fill_null(-1).to_numpy()
        )
        return pa.array(unit_to_class[units], pa.int64())

    vocab_units_df = with_columns(
        lookup_join(vocab_df, word_units_df, ["word"], "left"),
        own=f"IF(word = '{_END_TOKEN}', {BOUNDARY}, own)",
    )
    class_sizes = dict(
        vocab_units_df.groupBy(arrow_udf(lookup_word_classes, "long")("word", "own"))
        .count()
        .collect()
    )
    return np.array(
        [class_sizes.get(class_id, 0) for class_id in range(lexicon.shape.classes)]
    )
