"""Inventory views at the latest snapshot: per position, and aggregated by category and warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.money import ratio, sum_or_zero
from tallyhouse.operators.relational import with_columns, summarize
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.semantic.positions import (
    DEMAND_LOOKBACK_DAYS,
    POSITION_KEY,
    TURNOVER_COLUMNS,
)
from tallyhouse.warehouse.facts import SNAPSHOT

_CATEGORY_COLUMNS = ("category_code", "category_name")
_WAREHOUSE_COLUMNS = (
    "warehouse_id",
    "warehouse_code",
    "warehouse_name",
    "warehouse_region",
)
_LABEL_COLUMNS = (
    "product_id",
    "product_no",
    "product_name",
    *_CATEGORY_COLUMNS,
    *_WAREHOUSE_COLUMNS,
)
_POSITION_METRIC_COLUMNS = (
    "on_hand_quantity",
    "reserved_quantity",
    "available_quantity",
    "unit_cost_at_snapshot",
    "positive_inventory_value",
    "trailing_90d_invoice_units",
    "average_daily_units_90d",
    "last_positive_sale_date",
    "days_since_last_positive_sale",
    "open_order_quantity",
    "stock_coverage_days",
    "slow_moving_flag",
    "target_stock_quantity_60d",
    "excess_quantity_60d",
    "excess_inventory_value_60d",
    "stockout_risk_flag",
)
_HAS_EXCESS = "excess_inventory_value_60d > 0"


def inventory_position(model: SemanticModel) -> DataFrame:
    """Return every inventory position with its dimension keys and its coverage, excess and risk metrics."""
    return model.rows(SNAPSHOT, _POSITION_METRIC_COLUMNS).selectExpr(
        "snapshot_date", *POSITION_KEY, *_POSITION_METRIC_COLUMNS
    )


def inventory_reporting_position(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return position metrics with dimension attributes, per-position turnover and a risk signal count."""
    columns = [
        "snapshot_date",
        *_LABEL_COLUMNS,
        *_POSITION_METRIC_COLUMNS,
        *TURNOVER_COLUMNS,
    ]
    signal_count_expr = (
        f"int(slow_moving_flag) + int({_HAS_EXCESS}) + int(stockout_risk_flag)"
    )
    return model.rows(SNAPSHOT, columns, context).selectExpr(
        *columns, f"{signal_count_expr} AS risk_signal_count"
    )


def inventory_risk_detail(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return each position's risk metrics with working capital and availability attention flags."""
    return inventory_reporting_position(model, context).selectExpr(
        "snapshot_date",
        *_LABEL_COLUMNS,
        "on_hand_quantity",
        "reserved_quantity",
        "available_quantity",
        "positive_inventory_value AS inventory_value",
        "average_daily_units_90d",
        "stock_coverage_days",
        "days_since_last_positive_sale",
        "open_order_quantity",
        "slow_moving_flag",
        "excess_quantity_60d",
        "excess_inventory_value_60d AS excess_inventory_value",
        "stockout_risk_flag",
        *TURNOVER_COLUMNS,
        "risk_signal_count",
        f"slow_moving_flag OR {_HAS_EXCESS} AS working_capital_attention_flag",
        "stockout_risk_flag AS availability_attention_flag",
    )


def inventory_by_category(model: SemanticModel) -> DataFrame:
    """Return inventory value, turnover, coverage and risk counts per category code, using its minimum name."""
    return _aggregate_inventory(model, _CATEGORY_COLUMNS)


def inventory_by_warehouse(model: SemanticModel) -> DataFrame:
    """Return inventory value, turnover, coverage and stockout risk per warehouse."""
    return _aggregate_inventory(model, _WAREHOUSE_COLUMNS).drop(
        "product_count", "slow_moving_position_count", "excess_position_count"
    )


def _aggregate_inventory(model: SemanticModel, attributes: Sequence[str]) -> DataFrame:
    """Aggregate positions by the first of ``attributes``, taking the minimum of the others.

    Pre-aggregating by product turns the two distinct product counts into plain counts.
    Turnover here covers only sales that match a position; the turnover KPI covers all sales.
    """
    sum_exprs = {
        "inventory_value": sum_or_zero("positive_inventory_value"),
        "trailing_365d_cogs": sum_or_zero("trailing_365d_cogs"),
        "on_hand_quantity": sum_or_zero("on_hand_quantity"),
        "demand": sum_or_zero("trailing_90d_invoice_units"),
        "slow_moving_inventory_value": sum_or_zero(
            "positive_inventory_value", "slow_moving_flag"
        ),
        "excess_inventory_value": sum_or_zero("excess_inventory_value_60d"),
    }
    count_exprs = {
        "slow_moving_position_count": "count_if(slow_moving_flag)",
        "excess_position_count": f"count_if({_HAS_EXCESS})",
        "stockout_risk_position_count": "count_if(stockout_risk_flag)",
    }
    metric_columns = [
        "trailing_365d_cogs",
        "trailing_90d_invoice_units",
        "slow_moving_flag",
        "excess_inventory_value_60d",
        "stockout_risk_flag",
    ]
    totals_df = summarize(
        summarize(
            model.rows(SNAPSHOT, [*attributes, *metric_columns]),
            [*attributes, "product_key"],
            **sum_exprs,
            **count_exprs,
        ),
        attributes[:1],
        **{name: f"min({name})" for name in attributes[1:]},
        **{name: sum_or_zero(name) for name in sum_exprs},
        stockout_risk_sku_count="count_if(stockout_risk_position_count > 0)",
        product_count="count(*)",
        **{name: f"sum({name})" for name in count_exprs},
    )
    return with_columns(
        totals_df,
        inventory_turnover=ratio("trailing_365d_cogs", "inventory_value"),
        average_daily_units_90d=ratio("demand", str(DEMAND_LOOKBACK_DAYS)),
        stock_coverage_days=ratio("on_hand_quantity", "demand", DEMAND_LOOKBACK_DAYS),
    ).selectExpr(
        *attributes,
        "inventory_value",
        "trailing_365d_cogs",
        "inventory_turnover",
        "on_hand_quantity",
        "average_daily_units_90d",
        "stock_coverage_days",
        "slow_moving_inventory_value",
        "excess_inventory_value",
        "stockout_risk_sku_count",
        "product_count",
        *count_exprs,
    )
