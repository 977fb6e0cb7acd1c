"""Run one corpus operator with default settings on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.url_filter import evaluate_urls
from tallyhouse.session import create_session


def listed_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each page's URL against the ``blocklist`` table in the input directory."""
    pages_df = read_table(spark, input_dir, "pages").select("page_id", "url")
    return evaluate_urls(pages_df, read_table(spark, input_dir, "blocklist"))


JOBS = {
    "quality": queries.repetition_quality,
    "line-dedup": queries.deduplicated_lines,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "mix": queries.temperature_mix,
    "tokens": queries.token_counts,
    "perplexity": queries.class_model_scores,
    "languages": queries.languages,
    "personal-data": queries.personal_data_spans,
    "urls": listed_pages,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.job(spark or create_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
