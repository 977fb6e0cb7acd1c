"""The inventory overview and inventory risk pages. Both use the latest snapshot regardless of the date filter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import ratio, sum_or_zero
from tallyhouse.operators.ranking import rank_all
from tallyhouse.operators.relational import summarize
from tallyhouse.reports.formatting import (
    add_highlight_columns,
    highlight_high,
    highlight_nonzero,
)
from tallyhouse.semantic.catalog import INVENTORY_KPIS
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.grouping import drill_levels
from tallyhouse.semantic.measures import AGGREGATES
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.semantic.positions import (
    AVAILABILITY_COLUMNS,
    DEMAND_COLUMNS,
    DEMAND_LOOKBACK_DAYS,
)
from tallyhouse.warehouse.facts import SNAPSHOT


def kpi_cards(model: SemanticModel, context: FilterContext = UNFILTERED) -> DataFrame:
    """Return the six inventory KPIs by category and warehouse, by each separately, and in total."""
    levels = {
        "category_warehouse": ("category_name", "warehouse_name"),
        "category": ("category_name",),
        "warehouse": ("warehouse_name",),
        "all": (),
    }
    cards = evaluate(
        model, [kpi.filtered_measure for kpi in INVENTORY_KPIS], levels, context
    )
    return cards.withColumnRenamed("level", "grain")


def value_by_category(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Rank categories by inventory value and include their excess inventory value."""
    categories = evaluate(
        model, ["inventory_value", "excess_inventory_value"], ["category_name"], context
    )
    return rank_all(categories, "inventory_value", ["category_name"])


def excess_by_category(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Rank categories by excess inventory value."""
    categories = evaluate(
        model, ["excess_inventory_value", "inventory_value"], ["category_name"], context
    )
    return rank_all(categories, "excess_inventory_value", ["category_name"])


def category_efficiency(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return stock coverage, turnover and inventory value by category."""
    return evaluate(
        model,
        ["stock_coverage_days", "inventory_turnover", "inventory_value"],
        ["category_name"],
        context,
    )


def warehouse_matrix(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return inventory efficiency by warehouse and in total, flagging high coverage and stockout risk."""
    measures = [
        "inventory_value",
        "inventory_turnover",
        "stock_coverage_days",
        "stockout_risk_sku_count",
    ]
    return add_highlight_columns(
        evaluate(model, measures, drill_levels("warehouse_name"), context),
        high_coverage_attention=highlight_high("stock_coverage_days"),
        stockout_attention=highlight_nonzero("stockout_risk_sku_count"),
    )


def warehouse_risk_matrix(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return inventory risk by warehouse and in total, flagging high excess inventory and stockout risk."""
    measures = [
        "inventory_value",
        "slow_moving_inventory_value",
        "excess_inventory_value",
        "stockout_risk_sku_count",
    ]
    return add_highlight_columns(
        evaluate(model, measures, drill_levels("warehouse_name"), context),
        high_excess_attention=highlight_high("excess_inventory_value"),
        stockout_attention=highlight_nonzero("stockout_risk_sku_count"),
    )


def position_scatter(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return stock coverage, inventory value and excess value by product and warehouse."""
    measures = ["stock_coverage_days", "inventory_value", "excess_inventory_value"]
    return evaluate(model, measures, ["product_name", "warehouse_name"], context)


def position_table(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return inventory risk metrics and flags by product and warehouse."""
    group_columns = ["category_name", "product_name", "warehouse_name"]
    return summarize(
        model.rows(
            SNAPSHOT, [*group_columns, *DEMAND_COLUMNS, *AVAILABILITY_COLUMNS], context
        ),
        group_columns,
        inventory_value=sum_or_zero("positive_inventory_value"),
        stock_coverage_days=ratio(
            "sum(on_hand_quantity)",
            "sum(trailing_90d_invoice_units)",
            DEMAND_LOOKBACK_DAYS,
        ),
        excess_inventory_value=sum_or_zero("excess_inventory_value_60d"),
        stockout_risk_sku_count=AGGREGATES["stockout_risk_sku_count"].sql(),
        available_quantity=sum_or_zero("available_quantity"),
        open_order_quantity=sum_or_zero("open_order_quantity"),
        days_since_last_positive_sale="min(days_since_last_positive_sale)",
        slow_moving_flag="bool_or(slow_moving_flag)",
        stockout_risk_flag="bool_or(stockout_risk_flag)",
    )
