"""Entry points that compute the governed KPIs and views from a directory of Parquet exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import DateRange
from tallyhouse.semantic import (
    catalog,
    executive_views,
    inventory_views,
    kpis,
    sales_views,
    time_views,
)
from tallyhouse.semantic.context import FilterContext
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.warehouse.dimensions import build_dimensions
from tallyhouse.warehouse.facts import SNAPSHOT
from tallyhouse.warehouse.star import VirtualStarSchema

# Filter preset: the core trade business of the two main depots in the first half of 2025.
HALF_YEAR_REVIEW = (
    FilterContext(DateRange(date(2025, 1, 1), date(2025, 6, 30)))
    .only(
        customer_group=["Strategic", "Trade"],
        warehouse_name=["Harbour Depot", "Uplands Depot"],
    )
    .excluding(category_name="Accessories")
)


def inventory_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every inventory position with its surrogate keys and its coverage, excess and risk metrics."""
    erp = ErpDataset.from_parquet(spark, input_dir)
    return inventory_views.inventory_position(
        SemanticModel(
            VirtualStarSchema(erp, build_dimensions(erp, SNAPSHOT.dimensions))
        )
    )


def kpi_reference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all eighteen KPIs over all loaded data."""
    return kpis.kpi_reference(SemanticModel.from_parquet(spark, input_dir))


def kpi_reference_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the twelve sales, order and margin KPIs over all loaded data."""
    return kpis.kpi_reference(
        SemanticModel.from_parquet(spark, input_dir), catalog.SALES_KPIS
    )


def kpi_reference_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the six inventory KPIs at the latest snapshot."""
    return kpis.kpi_reference(
        SemanticModel.from_parquet(spark, input_dir), catalog.INVENTORY_KPIS
    )


def executive_kpi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the eleven executive KPIs, one row each."""
    executive_kpis = [catalog.KPIS[kpi_id] for kpi_id in catalog.EXECUTIVE_KPI_IDS]
    return kpis.kpi_reference(
        SemanticModel.from_parquet(spark, input_dir), executive_kpis
    )


def executive_kpi_row(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the eleven executive KPIs pivoted into a single row."""
    return kpis.pivot_kpis(executive_kpi(spark, input_dir), catalog.EXECUTIVE_KPI_IDS)


def kpi_display(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the eighteen KPIs as formatted text, with a display folder per domain."""
    return kpis.format_kpis(kpi_reference(spark, input_dir))


def kpi_lineage_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each KPI's definition, its source fields and their data profiles."""
    return kpis.build_kpi_lineage(SemanticModel.from_parquet(spark, input_dir))


def kpis_in_filter_context(
    spark: SparkSession, input_dir: str, context: FilterContext = HALF_YEAR_REVIEW
) -> DataFrame:
    """Return all eighteen KPIs evaluated in the given filter context."""
    return kpis.evaluate_kpis(SemanticModel.from_parquet(spark, input_dir), context)


def sales_margin_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly sales, margin, customer and order measures over the full history."""
    return sales_views.sales_margin_monthly(
        SemanticModel.from_parquet(spark, input_dir)
    )


def sales_margin_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return margin measures and ranks for every customer, product and category."""
    return sales_views.sales_margin_drivers(
        sales_views.aggregate_by_entity(SemanticModel.from_parquet(spark, input_dir))
    )


def sales_margin_exceptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customers and products with material sales and a low margin, high discounts or high returns."""
    totals_df = sales_views.aggregate_by_entity(
        SemanticModel.from_parquet(spark, input_dir), ["customer", "product"]
    )
    return sales_views.sales_margin_exceptions(totals_df)


def executive_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sales, margin and inventory measures by category."""
    return executive_views.executive_category(
        SemanticModel.from_parquet(spark, input_dir)
    )


def executive_attention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the material categories that need management attention."""
    return executive_views.executive_attention(executive_category(spark, input_dir))


def inventory_reporting_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return position metrics with dimension attributes, turnover and a risk signal count."""
    return inventory_views.inventory_reporting_position(
        SemanticModel.from_parquet(spark, input_dir)
    )


def inventory_risk_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the risk metrics and attention flags for every inventory position."""
    return inventory_views.inventory_risk_detail(
        SemanticModel.from_parquet(spark, input_dir)
    )


def inventory_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return inventory value, turnover, coverage and risk by category."""
    return inventory_views.inventory_by_category(
        SemanticModel.from_parquet(spark, input_dir)
    )


def inventory_by_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return inventory value, turnover, coverage and risk by warehouse."""
    return inventory_views.inventory_by_warehouse(
        SemanticModel.from_parquet(spark, input_dir)
    )


def base_measures_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the base measures used by the KPIs, by month and warehouse."""
    return time_views.base_measures_by_month(
        SemanticModel.from_parquet(spark, input_dir)
    )


def prior_year_daily_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily net sales per warehouse compared with the same date in the prior year."""
    return time_views.prior_year_daily_sales(
        SemanticModel.from_parquet(spark, input_dir)
    )


def orders_by_date_role(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly orders by order date and by promised date."""
    return time_views.orders_by_date_role(SemanticModel.from_parquet(spark, input_dir))
