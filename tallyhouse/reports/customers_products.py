"""Datasets for the customer and product report page."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.ranking import top_rows
from tallyhouse.reports import formatting
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.grouping import drill_levels
from tallyhouse.semantic.model import SemanticModel

_MARGIN_AND_LEAKAGE = ("gross_profit", "gross_margin", "discount_rate", "return_rate")


def top_customers(
    model: SemanticModel, context: FilterContext = UNFILTERED, count: int = 10
) -> DataFrame:
    """Return the top ``count`` customers by net sales."""
    customers = evaluate(
        model,
        ["net_sales", "gross_profit"],
        ["customer_name"],
        model.with_default_period(context),
    )
    return top_rows(customers, count, "net_sales", ["customer_name"])


def top_products(
    model: SemanticModel, context: FilterContext = UNFILTERED, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by gross profit."""
    products = evaluate(
        model,
        ["gross_profit", "net_sales"],
        ["product_name"],
        model.with_default_period(context),
    )
    return top_rows(products, count, "gross_profit", ["product_name"])


def rankings_per_category(
    model: SemanticModel, context: FilterContext = UNFILTERED, count: int = 10
) -> DataFrame:
    """Compute the top customers and top products within each category in a single pass."""
    levels = {
        "top_customers": ("category_name", "customer_name"),
        "top_products": ("category_name", "product_name"),
    }
    aggregated = evaluate(
        model, ["net_sales", "gross_profit"], levels, model.with_default_period(context)
    ).selectExpr(
        "*",
        "coalesce(customer_name, product_name) AS label",
        "IF(level = 'top_customers', net_sales, gross_profit) AS score",
    )
    ranked = top_rows(
        aggregated, count, "score", ["label"], within=["category_name", "level"]
    )
    return ranked.selectExpr(
        "category_name", "level AS visual", "rank", "label", "net_sales", "gross_profit"
    )


def category_matrix(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return sales, margin, and discount and return rates at the total, category and product levels."""
    levels = drill_levels("category_name", "product_name")
    return evaluate(
        model,
        ["net_sales", *_MARGIN_AND_LEAKAGE],
        levels,
        model.with_default_period(context),
    )


def customer_matrix(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return sales, growth, margin, and discount and return rates at the total, customer group and customer levels."""
    levels = drill_levels("customer_group", "customer_name")
    measures = ["net_sales", "sales_growth", *_MARGIN_AND_LEAKAGE]
    return evaluate(model, measures, levels, model.with_default_period(context))


def customer_matrix_formats(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return conditional formatting values for each row of the customer matrix."""
    rules = {
        "growth_sign": formatting.diverging_sign("sales_growth"),
        "margin_heat": formatting.heatmap_scale("gross_margin"),
        "nonzero_return_attention": formatting.highlight_nonzero("return_rate"),
        "low_margin_attention": formatting.highlight_low("gross_margin"),
        "high_discount_attention": formatting.highlight_high("discount_rate"),
    }
    formatted = formatting.add_highlight_columns(
        customer_matrix(model, context), **rules
    )
    return formatted.selectExpr("level", "customer_group", "customer_name", *rules)


def product_scatter(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return sales and margin per product, to identify high-revenue, low-margin products."""
    measures = ["net_sales", "gross_profit", "gross_margin"]
    return evaluate(
        model, measures, ["product_name"], model.with_default_period(context)
    )


def detail_table(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return sales, units and margin for each customer and product pair with a sale or return."""
    measures = ["net_sales", "units_sold", "gross_profit", "gross_margin"]
    return evaluate(
        model,
        measures,
        ["customer_name", "product_name"],
        model.with_default_period(context),
    )
