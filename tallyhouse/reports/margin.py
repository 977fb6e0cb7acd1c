"""The margin and leakage page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.money import ratio
from tallyhouse.operators.execution import pin
from tallyhouse.operators.ranking import rank_all, top_rows
from tallyhouse.reports.slicers import SLICERS, build_cards_by_selection
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.semantic.sales_views import aggregate_by_entity, sales_margin_exceptions


def kpi_cards(
    model: SemanticModel,
    context: FilterContext = UNFILTERED,
    slicers: Mapping[str, str] = SLICERS,
) -> DataFrame:
    """Compute profit, discount and return KPIs, in total and for every slicer selection."""
    measures = [
        "gross_profit",
        "gross_margin",
        "discount_value",
        "discount_rate",
        "return_value",
        "return_rate",
    ]
    return build_cards_by_selection(model, measures, context, slicers)


def customer_scatter(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return sales and margin by customer, with the overall margin as a reference line."""
    measures = ["net_sales", "gross_profit", "gross_margin"]
    customers = pin(
        evaluate(model, measures, ["customer_name"], model.with_default_period(context))
    )
    overall_margin = customers.selectExpr(ratio("sum(gross_profit)", "sum(net_sales)"))
    return customers.withColumn("overall_gross_margin", overall_margin.scalar())


def leakage_by_category(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Compute discount and return values by category, ranked by discount value."""
    measures = ["discount_value", "return_value"]
    categories = evaluate(
        model, measures, ["category_name"], model.with_default_period(context)
    )
    return rank_all(categories, "discount_value", ["category_name"])


def customer_attention(
    model: SemanticModel, context: FilterContext = UNFILTERED, count: int = 12
) -> DataFrame:
    """Return the top customers by net sales with a margin, discount or return exception. Defaults to all history."""
    exceptions = sales_margin_exceptions(
        aggregate_by_entity(model, ["customer"], context)
    ).selectExpr(
        "entity_key AS customer_id",
        "entity_label AS customer_name",
        "net_sales",
        "gross_profit",
        "gross_margin_pct",
        "discount_rate_pct",
        "return_rate_pct",
    )
    return top_rows(exceptions, count, "net_sales", ["customer_name", "customer_id"])
