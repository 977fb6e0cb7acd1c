"""Command-line interface with one subcommand per job, for use by a scheduler.

Jobs that run checks print a JSON summary and exit with status 0 if all checks pass, otherwise 2.
A missing table, malformed CSV file or unknown filter attribute is reported by name, also with status 2.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.functions.calendar import DateRange
from tallyhouse.plans import (
    changes,
    export,
    publishing,
    raw_layer,
    stock_books,
    warehouse_build,
)
from tallyhouse.plans.refresh import STAGES, Refresh
from tallyhouse.plans.sales_mart import SalesMart
from tallyhouse.posting import balances, credit_memos, invoices, ledger, rescale
from tallyhouse.quality.report import CHECKS_FAILED, CheckReport
from tallyhouse.quality.source import source_checks
from tallyhouse.reports.pages import PAGES
from tallyhouse.semantic.context import FilterContext, UnknownAttributeError
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.session import create_session
from tallyhouse.sources.csv_tables import MalformedCsvError
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.normalized import NormalizedDataset, normalize
from tallyhouse.sources.schemas import MissingEntityError
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.live_table import StreamContext
from tallyhouse.streaming.tables import LIVE_TABLES

Arguments = argparse.Namespace

_OPTIONS = {
    "--input": {"required": True, "help": "folder with the ERP's tables"},
    "--format": {
        "choices": ["parquet", "csv", "csv-crlf"],
        "default": "parquet",
        "help": "format of the input",
    },
    "--normalized": {
        "action": "store_true",
        "help": "the input consists of the nineteen normalized entities",
    },
    "--as-normalized": {
        "action": "store_true",
        "help": "write the nineteen normalized entities",
    },
    "--corrected": {
        "action": "store_true",
        "help": "keep repeated rows once and apply the change records",
    },
    "--output": {"required": True, "help": "folder to publish into"},
    "--raw": {"required": True, "help": "folder of the raw layer"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--report": {"help": "file to write the JSON check report to"},
    "--allow-failures": {"action": "store_true", "help": "export even if checks fail"},
    "--run-id": {
        "required": True,
        "help": "name of this run; give the same name to resume it",
    },
    "--stop-after": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "last stage to do",
    },
    "--page": {"nargs": "+", "choices": list(PAGES), "required": True},
    "--dates": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "reporting period",
    },
    "--only": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("ATTRIBUTE", "VALUE"),
    },
    "--excluding": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("ATTRIBUTE", "VALUE"),
    },
    "--annual-revenue": {
        "type": int,
        "default": rescale.RevenueTarget.annual_revenue,
        "help": "yearly net sales",
    },
    "--table": {"choices": list(LIVE_TABLES), "required": True},
    "--every": {"help": "keep running and poll this often, such as '30 seconds'"},
}
_EXPORT_OPTIONS = ("--input", "--format", "--normalized")

Job = Callable[[SparkSession, Arguments], int | None]
_JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.job(spark or create_session(), args) or 0
    except (MalformedCsvError, MissingEntityError, UnknownAttributeError) as error:
        print(error, file=sys.stderr)
        return CHECKS_FAILED


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


@_register_job("validate", *_EXPORT_OPTIONS, "--report")
def _validate(spark: SparkSession, args: Arguments) -> int:
    """Validate an export's keys, referential integrity and totals."""
    return _emit_report(
        spark, args, CheckReport.run(source_checks(_load_dataset(spark, args)))
    )


@_register_job(
    "export-csv",
    *_EXPORT_OPTIONS,
    "--output",
    "--as-normalized",
    "--corrected",
    "--allow-failures",
    "--report",
)
def _export_csv(spark: SparkSession, args: Arguments) -> int:
    """Validate an export and write it as CSV with a manifest."""
    layout = normalize if args.as_normalized else export.as_delivered
    erp = (
        changes.corrected_dataset(_load_dataset(spark, args))
        if args.corrected
        else _load_dataset(spark, args)
    )
    result = export.export_dataset(erp, args.output, args.allow_failures, layout)
    _emit_report(spark, args, result.report)
    return result.exit_status


@_register_job("load-raw", *_EXPORT_OPTIONS, "--raw", "--report")
def _load_raw(spark: SparkSession, args: Arguments) -> int:
    """Replace the raw layer from an export."""
    result, _ = raw_layer.load_raw_layer(
        _load_dataset(spark, args), TableStore(spark, args.raw)
    )
    return _emit_report(spark, args, result.report)


@_register_job("load-records", *_EXPORT_OPTIONS, "--output")
def _load_records(spark: SparkSession, args: Arguments) -> None:
    """Parse incoming CSV records into typed tables and quarantine invalid records."""
    raw_layer.load_export_records(
        _load_dataset(spark, args), TableStore(spark, args.output)
    )


@_register_job("build-warehouse", "--raw", "--warehouse", "--report")
def _build_warehouse(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the star schema from the raw layer."""
    raw = raw_layer.raw_dataset(TableStore(spark, args.raw).current())
    return _emit_report(
        spark,
        args,
        warehouse_build.build_star_schema(
            raw, TableStore(spark, args.warehouse)
        ).report,
    )


@_register_job("publish-views", "--warehouse", "--output", "--report")
def _publish_views(spark: SparkSession, args: Arguments) -> int:
    """Publish the governed KPI, sales, executive and inventory views."""
    warehouse = TableStore(spark, args.warehouse).current()
    return _emit_report(
        spark,
        args,
        publishing.publish_semantic_layer(
            warehouse, TableStore(spark, args.output)
        ).report,
    )


@_register_job("publish-bi", "--warehouse", "--output", "--report")
def _publish_bi(spark: SparkSession, args: Arguments) -> int:
    """Publish the tables that the BI tool imports."""
    warehouse = TableStore(spark, args.warehouse).current()
    return _emit_report(
        spark,
        args,
        publishing.publish_bi_model(warehouse, TableStore(spark, args.output)).report,
    )


@_register_job(
    "publish-page",
    "--warehouse",
    "--output",
    "--page",
    "--dates",
    "--only",
    "--excluding",
)
def _publish_page(spark: SparkSession, args: Arguments) -> None:
    """Publish report page data with the given filters applied."""
    context = FilterContext(DateRange(*args.dates) if args.dates else None)
    for attribute, *values in args.only:
        context = context.only(**{attribute: values})
    for attribute, *values in args.excluding:
        context = context.excluding(**{attribute: values})
    model = SemanticModel.stored(TableStore(spark, args.warehouse).current())
    publishing.publish_pages(model, args.page, TableStore(spark, args.output), context)


@_register_job(
    "refresh", *_EXPORT_OPTIONS, "--output", "--run-id", "--stop-after", "--report"
)
def _refresh(spark: SparkSession, args: Arguments) -> int:
    """Load, build and publish the KPIs in one resumable run."""
    return _emit_report(
        spark,
        args,
        Refresh(_load_dataset(spark, args), args.output, args.run_id).run(
            args.stop_after
        ),
    )


@_register_job("merge-order-lines", *_EXPORT_OPTIONS, "--output")
def _merge_order_lines(spark: SparkSession, args: Arguments) -> None:
    """Merge change records into a stored copy of the order lines."""
    erp = _load_dataset(spark, args)
    mirror = changes.OrderLineMirror(TableStore(spark, args.output))
    if not mirror.exists():
        mirror.start_from(erp.table("sales_order_line"))
    mirror.merge(erp.table("export_record"))


@_register_job("upsert-customers", *_EXPORT_OPTIONS, "--warehouse")
def _upsert_customers(spark: SparkSession, args: Arguments) -> None:
    """Upsert records into the customer dimension, preserving surrogate keys."""
    changes.upsert_dim_customer(
        TableStore(spark, args.warehouse),
        _load_dataset(spark, args).table("export_record"),
    )


@_register_job("refresh-sales", *_EXPORT_OPTIONS, "--output")
def _refresh_sales(spark: SparkSession, args: Arguments) -> None:
    """Apply a batch of documents, costs or customers to the stored sales fact table."""
    SalesMart(TableStore(spark, args.output)).apply(_load_dataset(spark, args))


@_register_job("post-invoices", *_EXPORT_OPTIONS, "--output")
def _post_invoices(spark: SparkSession, args: Arguments) -> None:
    """Post invoices for shipped but unbilled goods."""
    invoices.post_invoices(_load_dataset(spark, args), TableStore(spark, args.output))


@_register_job("post-credit-memos", *_EXPORT_OPTIONS, "--output")
def _post_credit_memos(spark: SparkSession, args: Arguments) -> None:
    """Post credit memos for return requests."""
    credit_memos.post_credit_memos(
        _load_dataset(spark, args), TableStore(spark, args.output)
    )


@_register_job("post-opening", *_EXPORT_OPTIONS, "--output")
def _post_opening(spark: SparkSession, args: Arguments) -> None:
    """Initialize a new inventory ledger with opening balances from the snapshot."""
    ledger.post_opening_balances(
        _load_dataset(spark, args), TableStore(spark, args.output)
    )


@_register_job("rebuild-books", *_EXPORT_OPTIONS, "--output", "--report")
def _rebuild_inventory_ledger(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the ledger, value entries and snapshot from opening stock and source documents."""
    result = stock_books.rebuild_inventory_ledger(
        _load_dataset(spark, args), TableStore(spark, args.output)
    )
    return _emit_report(spark, args, result.report)


@_register_job("post-ledger", *_EXPORT_OPTIONS, "--output")
def _post_ledger(spark: SparkSession, args: Arguments) -> None:
    """Post ledger and value entries for document lines missing from the stored ledger."""
    erp = _load_dataset(spark, args)
    ledger_store = TableStore(spark, args.output)
    ledger.open_books(erp, ledger_store)
    ledger.post_ledger_entries(erp, ledger_store)
    ledger.post_value_entries(ledger_store)


@_register_job("post-balance", *_EXPORT_OPTIONS, "--output")
def _post_balance(spark: SparkSession, args: Arguments) -> None:
    """Post the ledger's closing balances as the next inventory snapshot."""
    balances.post_inventory_balance(
        _load_dataset(spark, args), TableStore(spark, args.output)
    )


@_register_job("rescale", *_EXPORT_OPTIONS, "--output", "--annual-revenue")
def _rescale(spark: SparkSession, args: Arguments) -> None:
    """Copy the sales documents with prices rescaled to meet a revenue target."""
    target = rescale.RevenueTarget(args.annual_revenue)
    rescale.rescale_sales(
        _load_dataset(spark, args), TableStore(spark, args.output), target
    )


@_register_job("stream", "--input", "--output", "--table", "--every")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update a live table from newly arrived files."""
    LIVE_TABLES[args.table].start(
        StreamContext(spark, args.input, args.output), args.every
    ).awaitTermination()


def _load_dataset(spark: SparkSession, args: Arguments) -> ErpDataset:
    dataset_cls = NormalizedDataset if args.normalized else ErpDataset
    if args.format == "parquet":
        return dataset_cls.from_parquet(spark, args.input)
    return dataset_cls.from_csv(
        spark, args.input, "\r\n" if args.format == "csv-crlf" else "\n"
    )


def _emit_report(spark: SparkSession, args: Arguments, report: CheckReport) -> int:
    if args.report:
        report.write(spark, args.report)
    print(json.dumps(report.summary()))
    return report.exit_status
