"""Builds all governed views from one semantic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.execution import run_concurrently, pin
from tallyhouse.semantic import executive_views, inventory_views, kpis, sales_views
from tallyhouse.semantic.model import SemanticModel


def build_governed_views(
    spark: SparkSession, model: SemanticModel
) -> dict[str, DataFrame]:
    """Build the eleven published views, keyed by name. Shared intermediate results are computed only once."""

    def build_sales_views() -> dict[str, DataFrame]:
        totals_df = sales_views.aggregate_by_entity(model)
        return {
            "sales_margin_monthly": sales_views.sales_margin_monthly(model),
            "sales_margin_drivers": sales_views.sales_margin_drivers(totals_df),
            "sales_margin_exceptions": sales_views.sales_margin_exceptions(totals_df),
        }

    def build_position_views() -> dict[str, DataFrame]:
        model.pin_positions(with_turnover=True)
        shared_views = run_concurrently(
            spark,
            {
                "kpi_reference": lambda: pin(kpis.kpi_reference(model)),
                "executive_category": lambda: pin(
                    executive_views.executive_category(model)
                ),
            },
        )
        return {
            **shared_views,
            "executive_kpi": kpis.filter_executive_kpis(shared_views["kpi_reference"]),
            "executive_attention": executive_views.executive_attention(
                shared_views["executive_category"]
            ),
            "inventory_position": inventory_views.inventory_position(model),
            "inventory_risk_detail": inventory_views.inventory_risk_detail(model),
            "inventory_by_category": inventory_views.inventory_by_category(model),
            "inventory_by_warehouse": inventory_views.inventory_by_warehouse(model),
        }

    view_groups = run_concurrently(
        spark, {"sales": build_sales_views, "positions": build_position_views}
    )
    return {**view_groups["sales"], **view_groups["positions"]}
