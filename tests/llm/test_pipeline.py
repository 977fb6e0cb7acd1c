"""Tests for each corpus cleaning stage in isolation and for the end-to-end pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_words,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

RNG = random.Random(9)
CLEAN_TEXTS = [" ".join(generate_words(RNG, 200)) for _ in range(12)]
BENCHMARK_ITEM = " ".join(generate_words(RNG, 20))
FOOTER = "This footer stands under many pages."
TEXTS = [
    *CLEAN_TEXTS[:8],
    f"{CLEAN_TEXTS[8]}\n{FOOTER}",
    f"{CLEAN_TEXTS[9]}\n{FOOTER[:-1]}",
    "buy it now " * 40,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} with a new ending",
    f"{CLEAN_TEXTS[10]} {BENCHMARK_ITEM} {CLEAN_TEXTS[11]}",
]


def documents(spark, rows):
    return table(spark, rows).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("web"),
            "n_chars": length("text").cast("long"),
        }
    )


def corpus(spark, corpus_dir, texts, benchmark_item=BENCHMARK_ITEM) -> str:
    documents(spark, enumerate(texts)).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, benchmark_item)], "item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_outputs_only_clean_text(spark, tmp_path):
    mixed_rows = (
        corpus_pipeline.run(spark, corpus(spark, tmp_path, TEXTS))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in enumerate([*TEXTS[:9], CLEAN_TEXTS[9]])
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in mixed_rows] == expected


@pytest.mark.parametrize("sizes", [(30, 20, 4), (9, 30, 4)], ids=["passage", "line"])
def test_line_dedup_does_not_mask_benchmark_contamination(spark, tmp_path, sizes):
    rng = random.Random(10)
    benchmark_item = "\n".join(" ".join(generate_words(rng, size)) for size in sizes)
    texts = [
        f"{CLEAN_TEXTS[0]} {benchmark_item} {CLEAN_TEXTS[1]}",
        f"{CLEAN_TEXTS[2]} {benchmark_item} {CLEAN_TEXTS[3]}",
        CLEAN_TEXTS[4],
    ]
    mixed_df = corpus_pipeline.run(
        spark, corpus(spark, tmp_path, texts, benchmark_item)
    )
    assert {row.doc_id for row in mixed_df.collect()} == {2}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", {10}),
        ("line_dedup", {11}),
        ("near_duplicates", {11, 12}),
        ("decontamination", {13}),
    ],
)
def test_stage_drops_expected_documents_and_preserves_schema(
    spark, tmp_path, name, dropped
):
    docs_df = with_conflicting_columns(documents(spark, with_edge_case_rows(TEXTS)))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, corpus(spark, tmp_path, [])
    )
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(rows)
    assert set(range(len(TEXTS))) - {row.doc_id for row in rows} == dropped


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [])).isEmpty()
