"""Detect personal data (PII) by bootstrapping from seed entities (based on Agichtein and Gravano, 2000).

Format rules provide the seeds. The words around seeds and other identifier-like values are context patterns,
and patterns and values form a bipartite graph over the corpus. A pattern is accepted if its values are mostly
known entities of one kind; its other values then become known entities and provide support for more patterns.
For example, a phone number without a country code is detected after "call us on" if many seed numbers
appear in the same context.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.mentions import (
    BASE_RULES,
    KEY_RULE,
    MENTIONS_TYPE,
    SeedRule,
    find_mentions,
)
from tallyhouse.llm.words import make_text_udf
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import with_columns, lookup_join, summarize


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping entities from seeds.

    A pattern's confidence is the summed confidence of its known values of one kind, divided by its number of
    distinct values plus the smoothing term ``doubt``. A pattern is accepted at ``min_confidence`` or above;
    the threshold must exceed 0.5 so that only one kind can qualify. ``trigger`` is a prefilter regex: texts
    that do not match it are assumed to contain no seeds or candidates.
    """

    rules: tuple[SeedRule, ...] = (*BASE_RULES, KEY_RULE)
    trigger: str = r"[\p{Nd}@]|[a-f]{40}"
    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0

    def __post_init__(self) -> None:
        if not 0.5 < self.min_confidence <= 1 or self.doubt < 0:
            raise ValueError(
                "Need a confidence above 0.5 and up to 1, and no negative doubt."
            )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row of ``docs(doc_id, text)``; other columns are ignored.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``confidence`` and a ``seed``
    flag. Spans are sorted, and seeds of different kinds may overlap. Every occurrence of a discovered value
    is tagged with its highest-confidence kind; ties go to the kind that sorts last by name.

    Null and empty texts have no spans. Ids may be null or duplicated: each row gets its own result, and
    duplicates add no support, since patterns count distinct values. Empty input yields empty output.
    """

    def extract_mentions(texts: pa.StringArray) -> pa.ListArray:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, config.trigger), texts, ""
        )
        batch_mentions = [
            find_mentions(text, config.rules) if text else []
            for text in prefiltered.to_pylist()
        ]
        return pa.array(batch_mentions, MENTIONS_TYPE)

    doc_mentions = docs.select(
        "doc_id",
        make_text_udf(extract_mentions, from_arrow_type(MENTIONS_TYPE))("text").alias(
            "mentions"
        ),
    )
    doc_mentions = materialize_as_table(
        with_columns(doc_mentions, row_id="monotonically_increasing_id()")
    )
    mentions = doc_mentions.selectExpr("row_id", "inline(mentions)")
    known_entities = _bootstrap_entities(mentions, config)
    discovered_spans = summarize(
        lookup_join(
            mentions.where("kind IS NULL").drop("kind", "patterns"),
            known_entities,
            ["value"],
        ),
        ["row_id"],
        discovered="collect_list(struct(start, end, kind, confidence, false AS seed))",
    )
    seed_spans = expr(
        "transform(filter(mentions, m -> m.kind IS NOT NULL),"
        " m -> struct(m.start, m.end, m.kind, 1D AS confidence, true AS seed))"
    )
    doc_spans = doc_mentions.select("row_id", "doc_id", seed_spans.alias("seeds")).join(
        discovered_spans, ["row_id"], "left"
    )
    return doc_spans.selectExpr(
        "doc_id", "sort_array(concat(seeds, coalesce(discovered, array()))) AS spans"
    )


def _bootstrap_entities(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed and each discovered ``value``.

    A value's confidence is fixed at discovery, so a pattern cannot inflate the scores of its own matches.
    """
    edges = materialize_as_table(
        mentions.selectExpr("value", "explode(patterns) AS pattern").distinct()
    )
    seeds = summarize(mentions.where("kind IS NOT NULL"), ["value"], kind="max(kind)")
    known_entities = materialize_as_table(with_columns(seeds, confidence="1D"))
    for _ in range(config.iterations):
        matches = lookup_join(
            edges,
            _select_confident_patterns(edges, known_entities, config),
            ["pattern"],
        )
        best_matches = summarize(
            matches, ["value"], best="max(struct(confidence, kind))"
        ).select("value", "best.*")
        new_entities = materialize_as_table(
            best_matches.join(known_entities, ["value"], "left_anti")
        )
        if new_entities.isEmpty():
            break
        known_entities = known_entities.unionByName(new_entities)
    return known_entities


def _select_confident_patterns(
    edges: DataFrame, known_entities: DataFrame, config: BootstrapConfig
) -> DataFrame:
    labelled_edges = lookup_join(edges, known_entities, ["value"], "left")
    support_by_kind = summarize(
        labelled_edges,
        ["pattern", "kind"],
        strings="count(*)",
        support="sum(confidence)",
    )
    # Round so that floating-point summation order cannot change the outcome for a pattern at the threshold.
    confidence_sql = f"round(max(support) / (sum(strings) + {config.doubt}), 9)"
    patterns = summarize(
        support_by_kind,
        ["pattern"],
        kind="max_by(kind, support)",
        confidence=confidence_sql,
    )
    return patterns.where(col("confidence") >= config.min_confidence)
