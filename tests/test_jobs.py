"""End-to-end job tests, run through the CLI where available."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from tallyhouse.cli import main
from tallyhouse.plans import queries, refresh
from tallyhouse.quality.views import check_view_invariants
from tallyhouse.sources.schemas import SOURCE_TABLES
from tests.exports import write_table


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.mark.parametrize("job", ["validate", "load-raw"])
def test_incomplete_export_fails_and_reports_missing_table(run, tmp_path, capsys, job):
    for table in SOURCE_TABLES.keys() - {"value_entry"}:
        write_table(table, [], tmp_path / "in" / f"{table}.parquet")
    output_args = ["--raw", tmp_path / "raw"] if job == "load-raw" else []
    assert run(job, "--input", tmp_path / "in", *output_args) == 2
    assert "value_entry" in capsys.readouterr().err
    assert not (tmp_path / "raw").exists()


@pytest.mark.parametrize(
    ("job", "source", "options", "complaint"),
    [
        ("post-invoices", "--input", [], "sales_order_line"),
        (
            "publish-views",
            "--warehouse",
            [],
            "nowhere lacks required entities: fact_sales",
        ),
        (
            "publish-page",
            "--warehouse",
            ["--page", "inventory_risk", "--only", "hue", "red"],
            "'hue'; choose from",
        ),
    ],
)
def test_invalid_arguments_fail_with_error_message(
    run, store, tmp_path, capsys, job, source, options, complaint
):
    assert (
        run(job, source, tmp_path / "nowhere", "--output", store.folder, *options) == 2
    )
    assert complaint in capsys.readouterr().err
    assert not store.current()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("load-records", "supplier"),
        ("merge-order-lines", "sales_order_line"),
        ("post-invoices", "invoice_header"),
        ("post-credit-memos", "credit_memo_header"),
        ("post-opening", "value_entry"),
        ("post-ledger", "value_entry"),
        ("refresh-sales", "fact_sales"),
        ("post-balance", "inventory_balance"),
        ("rescale", "erp_product"),
        ("stream --table stock_on_hand", "stock_on_hand"),
    ],
)
def test_jobs_without_checks_publish_and_exit_zero(run, flawless, store, job, table):
    assert run(*job.split(), "--input", flawless, "--output", store.folder) == 0
    assert table in store.current()
