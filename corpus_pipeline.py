"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, and every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse import create_session
from tallyhouse.llm.columns import has_word, unpack_row, pack_row
from tallyhouse.llm.decontamination import ExcerptConfig, remove_contaminated
from tallyhouse.llm.jaccard_join import remove_near_duplicates
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.repetition import filter_by_quality
from tallyhouse.llm.tables import read_table
from tallyhouse.session import new_scratch_path


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop short, repetitive or symbol-heavy documents. Null and empty texts count as short."""
    return filter_by_quality(docs)


def deduplicate_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents left with no words as a result."""
    deduplicated = remove_repeated_lines(docs.select("doc_id", "text", pack_row()))
    filtered = deduplicated.where((col("n_removed_lines") == 0) | has_word(col("text")))
    return unpack_row(filtered, text=col("text"), n_chars=length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, linking documents that share 80% of five-word shingles."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of any item in the ``benchmark`` table.

    Line deduplication can leave a partial item in a document, so benchmark lines of eight or more words
    are also treated as items, and any 13 consecutive words from an item count as a match.
    """
    return remove_contaminated(
        docs, read_table(spark, corpus_dir, "benchmark"), excerpts=ExcerptConfig()
    )


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Resample to the input's total word count using smoothed source weights, returning one row per draw."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, corpus_dir)
        path = new_scratch_path(spark, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(create_session(), arguments.corpus).write.parquet(arguments.output)
