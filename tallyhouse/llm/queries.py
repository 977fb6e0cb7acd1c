"""Queries that run each corpus operator with standard settings, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tallyhouse.llm.class_model import ClassBigramModel
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import find_near_duplicate_groups
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mentions import BASE_RULES
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.repetition import evaluate_quality
from tallyhouse.llm.segments import Similarity
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.token_counts import count_tokens


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture of documents using temperature-scaled source weights."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over 1,024 tokens."""
    return count_tokens(_read_documents(spark, data_dir)).drop("text")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a class-based model trained with one of seven folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(7) == 2
    model = ClassBigramModel.fit(docs.where(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier line in the corpus."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of three folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the four base kinds.

    The base kinds are listed first, then access keys, then spans discovered from context, labelled ``identifier``.
    """
    doc_spans = find_personal_data(_read_documents(spark, data_dir))

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter(
            "spans",
            lambda span: when(span.seed, span.kind).otherwise("identifier") == kind,
        )
        return transform(
            matching_spans, lambda span: concat_ws(":", lit(kind), span.start, span.end)
        )

    base_spans = {rule.kind: format_spans(rule.kind) for rule in BASE_RULES}
    return doc_spans.select(
        "doc_id",
        *(
            size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in base_spans.items()
        ),
        sha2(concat_ws(",", *base_spans.values()), 256).alias("base_sha256"),
        concat_ws(
            ",", *base_spans.values(), format_spans("key"), format_spans("identifier")
        ).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), Similarity(shingle_words=3, percent=90)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and the fraction of it they contain."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so any engine can reproduce it. Null ids go to fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(0))
