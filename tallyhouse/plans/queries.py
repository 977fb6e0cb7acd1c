"""Trial runs of the end-to-end jobs on a directory of Parquet exports.

Each function runs its job against a new scratch location in the shared directory and returns a summary of
the output. For persistent output, call the jobs with your own stores or use the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.execution import run_concurrently
from tallyhouse.plans import publishing, stock_books
from tallyhouse.plans.refresh import Refresh
from tallyhouse.reports.pages import PAGES
from tallyhouse.semantic.context import FilterContext
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.semantic.queries import HALF_YEAR_REVIEW
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.store import DraftVersion, TableStore
from tallyhouse.warehouse.dimensions import CUSTOMER
from tallyhouse.warehouse.facts import FACTS, Fact
from tallyhouse.warehouse.working_copy import REPORTING_FACTS, working_copy


def publish_semantic_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eleven semantic views and return their row counts and totals."""
    warehouse = working_copy(ErpDataset.from_parquet(spark, folder))
    published = publishing.publish_semantic_layer(
        warehouse, TableStore.scratch(spark, "semantic")
    )
    return publishing.describe_views(published.tables)


def publish_report_page(
    spark: SparkSession, folder: str, context: FilterContext = HALF_YEAR_REVIEW
) -> DataFrame:
    """Publish all six report pages from one warehouse build, filtered by ``context``, and return their metrics."""
    model = SemanticModel.stored(working_copy(ErpDataset.from_parquet(spark, folder)))
    published = publishing.publish_pages(
        model, PAGES, TableStore.scratch(spark, "pages"), context
    )
    return publishing.describe_pages(published)


def refresh_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh after the dimensions stage, resume it, and return the published KPIs."""
    refresh = Refresh(
        ErpDataset.from_parquet(spark, folder),
        new_scratch_path(spark, "refresh"),
        run_id="trial",
    )
    refresh.run(stop_after="dimensions")
    refresh.run()
    return refresh.store("kpis").current()["kpi_reference"]
