"""The sales performance page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import year_month
from tallyhouse.operators.ranking import top_rows
from tallyhouse.reports.slicers import SLICERS, build_cards_by_selection
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.grouping import MONTH, drill_levels
from tallyhouse.semantic.model import SemanticModel

_VOLUME_MEASURES = (
    "net_sales",
    "sales_growth",
    "units_sold",
    "order_count",
    "average_order_value",
)


def kpi_cards(
    model: SemanticModel,
    context: FilterContext = UNFILTERED,
    slicers: Mapping[str, str] = SLICERS,
) -> DataFrame:
    """Return sales, growth, unit, order and customer KPIs, in total and for every slicer selection."""
    return build_cards_by_selection(
        model, [*_VOLUME_MEASURES, "active_customers"], context, slicers
    )


def monthly_trend(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return sales, profit and growth for every month in the period, including months without sales."""
    measures = ["net_sales", "gross_profit", "sales_growth"]
    monthly_totals = evaluate(
        model, measures, [MONTH], model.with_default_period(context), keep_empty=True
    )
    return monthly_totals.selectExpr(
        f"{year_month(MONTH)} AS year_month", *measures
    ).orderBy("year_month")


def top_categories(
    model: SemanticModel, context: FilterContext = UNFILTERED, count: int = 10
) -> DataFrame:
    """Return the top ``count`` categories by net sales."""
    categories = evaluate(
        model, ["net_sales"], ["category_name"], model.with_default_period(context)
    )
    return top_rows(categories, count, "net_sales", ["category_name"])


def owner_matrix(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return sales and orders at each drill-down level: total, salesperson, customer group and customer."""
    levels = drill_levels("salesperson_name", "customer_group", "customer_name")
    return evaluate(
        model,
        [*_VOLUME_MEASURES, "gross_margin"],
        levels,
        model.with_default_period(context),
    )
