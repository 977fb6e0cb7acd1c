"""Language identification using unigram models over a fixed vocabulary of byte-level subword pieces.

Each language has its own probabilities for the same pieces. The likelihood of a text under a language
is the sum over all of its segmentations (Kudo, 2018), computed with the forward algorithm. Pieces never
span whitespace, so the sum factorizes over words and each distinct word is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    split,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import unpack_row, pack_row
from tallyhouse.llm.lattice import Lattice, PieceTrie
from tallyhouse.llm.token_counts import tokenizer_file
from tallyhouse.llm.words import Words, chunk_slices, struct_array, make_text_udf
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import summarize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
MAX_LANGUAGES = 512

_CHUNK_BYTES = 6 << 20
# Approximate lattice size: the number of nodes times the number of languages scored.
_LATTICE_CELLS = 1 << 18
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier whose ``log_probabilities`` have a row per ``trie`` piece and columns for the sorted ``languages``."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_path: str | None = None,
        documents_per_language: int = 5000,
        iterations: int = 3,
    ) -> LanguageIdentifier:
        """Estimate piece probabilities from ``docs(text, lang)`` using expectation-maximization (EM).

        ``vocabulary_path`` points to a ``.tiktoken`` file. A language with more than ``documents_per_language``
        texts is downsampled by text hash to about that many. Rows with a null label or no letters are
        ignored. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        trie = PieceTrie.read(vocabulary_path or tokenizer_file(DEFAULT_VOCABULARY))
        labelled_docs = docs.select("lang", "text").where(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        labelled_docs = labelled_docs.withColumn(
            "draw", xxhash64("text") / 2.0**64 + 0.5
        )
        language_stats = summarize(
            labelled_docs, ["lang"], texts="count(*)", lowest="min(draw)"
        ).limit(MAX_LANGUAGES + 1)
        language_stats = sorted(language_stats.collect())
        if len(language_stats) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
        languages = [row.lang for row in language_stats]
        model = cls(
            trie,
            languages,
            np.full((trie.size, len(languages)), -np.log(trie.size), np.float32),
        )
        if not languages:
            return model

        sample_fractions = lit(
            [
                max(row.lowest, documents_per_language / row.texts)
                for row in language_stats
            ]
        )
        indexed_docs = labelled_docs.withColumn(
            "language", (array_position(lit(languages), col("lang")) - 1).cast("int")
        )
        sampled_docs = indexed_docs.where(
            col("draw") <= get(sample_fractions, "language")
        )
        words = sampled_docs.select(
            "language", explode(split("text", r"\s+")).alias("word")
        ).where("word != ''")
        words = materialize_as_table(
            summarize(words, ["language", "word"], count="count(*)")
        )
        for _ in range(iterations):
            model = model._improved(words)
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``lang_pred`` and its posterior probability ``score``, based on each row's full ``text``.

        The prior over languages is uniform, and ties are broken alphabetically. A text that is null or
        has no letters gets ``und`` with score 0, as does every text if the model has no languages. Rows are
        scored independently, without a shuffle; duplicates get identical results and empty input gives empty output.
        """
        predict_fn = partial(
            _predict_language, self.trie, self.languages, self.log_probabilities
        )
        predict_udf = make_text_udf(
            predict_fn, "language string, score double", _CHUNK_BYTES
        )
        predictions = docs.select(
            pack_row(),
            predict_udf(when(col("text").rlike(r"\p{L}"), col("text"))).alias("guess"),
        )
        return unpack_row(
            predictions, lang_pred=col("guess.language"), score=col("guess.score")
        )

    def _improved(self, word_counts: DataFrame) -> LanguageIdentifier:
        """Run one EM iteration over ``word_counts(language, word, count)`` and return the updated model."""
        e_step = partial(_expected_counts, self.trie, self.log_probabilities)
        expected_counts = summarize(
            word_counts.mapInArrow(e_step, "cell long, count double"),
            ["cell"],
            count="sum(count)",
        ).toArrow()
        counts = np.full(self.log_probabilities.shape[::-1], _SMOOTHING)
        counts.ravel()[expected_counts["cell"].to_numpy()] += expected_counts[
            "count"
        ].to_numpy()
        log_probabilities = np.log(counts / counts.sum(1, keepdims=True)).T
        return LanguageIdentifier(
            self.trie,
            self.languages,
            np.ascontiguousarray(log_probabilities, np.float32),
        )


def _expected_counts(
    trie: PieceTrie, log_probs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's expected piece counts, keyed by flat index into the (language, piece) matrix."""
    counts = np.zeros(log_probs.shape[::-1])
    for batch in batches:
        for language_idx in pc.unique(batch["language"]).to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language_idx))
            words = pc.utf8_lower(language_batch["word"].cast(pa.string()))
            frequencies = language_batch["count"].to_numpy()
            language_log_probs = np.ascontiguousarray(log_probs[:, language_idx])
            for chunk in chunk_slices(words, _LATTICE_CELLS):
                counts[language_idx] += Lattice.of(words[chunk], trie).expected_counts(
                    language_log_probs, frequencies[chunk]
                )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts.ravel()[flat_indices]})


def _predict_language(
    trie: PieceTrie, languages: list[str], log_probs: np.ndarray, texts: pa.StringArray
) -> pa.StructArray:
    predicted_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        is_nonempty = pc.binary_length(texts).to_numpy() > 0
        log_likelihoods = _log_likelihoods(trie, log_probs, texts)[is_nonempty]
        predicted_indices[is_nonempty] = log_likelihoods.argmax(1)
        scores[is_nonempty] = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(1, keepdims=True)
        ).sum(1)
    return struct_array(
        language=pa.array([*languages, UNDETERMINED]).take(predicted_indices),
        score=scores,
    )


def _log_likelihoods(
    trie: PieceTrie, log_probs: np.ndarray, texts: pa.StringArray
) -> np.ndarray:
    """Return the natural log-likelihood of each lowercased text under each language."""
    words = Words.of(pc.utf8_lower(texts))
    num_languages = log_probs.shape[1]
    word_scores = np.zeros((num_languages, len(words.distinct)), np.float32)
    for chunk in chunk_slices(words.distinct, _LATTICE_CELLS // num_languages):
        word_scores[:, chunk] = (
            Lattice.of(words.distinct[chunk], trie).log_likelihoods(log_probs).T
        )
    return np.column_stack(
        [
            words.ids.total(scores.astype(float)[words.ids.values])
            for scores in word_scores
        ]
    )
