"""Datasets for the executive overview report page."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.executive_views import executive_attention, executive_category
from tallyhouse.semantic.kpis import evaluate_kpis
from tallyhouse.semantic.model import SemanticModel

_CARDS = (
    "net_sales",
    "sales_growth_pct",
    "gross_profit",
    "gross_margin_pct",
    "inventory_value",
    "stockout_risk_sku_count",
)


def kpi_cards(model: SemanticModel, context: FilterContext = UNFILTERED) -> DataFrame:
    """Return sales and margin KPIs for the period and inventory KPIs as of the latest snapshot."""
    return evaluate_kpis(model, context, _CARDS)


def category_portfolio(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return net sales, gross margin and inventory value per category."""
    measures = ["net_sales", "gross_margin", "inventory_value"]
    return evaluate(
        model, measures, ["category_name"], model.with_default_period(context)
    )


def category_attention_table(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return the categories flagged by the governed rules, evaluated within the page's period and filters."""
    return executive_attention(
        executive_category(model, model.with_default_period(context))
    )
