"""Data quality checks and reconciliations for a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.execution import run_concurrently, pin, materialize_all
from tallyhouse.quality import views
from tallyhouse.semantic.inventory_views import inventory_position
from tallyhouse.semantic.kpis import kpi_reference
from tallyhouse.semantic.layer import build_governed_views
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.warehouse.dimensions import dim_date
from tallyhouse.warehouse.facts import FACTS
from tallyhouse.warehouse.working_copy import working_copy


def reconcile_semantic_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile KPIs and inventory positions against the warehouse."""
    model = SemanticModel.from_parquet(spark, folder)
    model.pin_positions()
    return views.reconcile_semantic_layer(
        model.star, kpi_reference(model), inventory_position(model)
    )


def check_view_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Validate coverage, ranks, signs and signal counts within each governed view."""
    return views.check_view_invariants(_materialize_views(spark, folder))


def _materialize_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    model = SemanticModel.stored(working_copy(ErpDataset.from_parquet(spark, folder)))
    return materialize_all(spark, build_governed_views(spark, model))
