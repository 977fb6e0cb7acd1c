"""Tests that the CLI runs an operator and writes its output. All URLs are synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.llm.__main__ import JOBS, main
from tests.llm.corpora import table
from tests.support import collect_as_dict


def test_job_reads_input_tables_and_writes_output(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "https://bad.example/"), (2, "https://good.example/")],
        "page_id",
        "url",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    pages_df.where("page_id = 1").write.parquet(f"{tmp_path}/blocklist.parquet")
    main(["urls", "--input", str(tmp_path), "--output", f"{tmp_path}/verdicts"], spark)
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/verdicts"), "page_id", "verdict"
    ) == {1: "block", 2: "allow"}


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
