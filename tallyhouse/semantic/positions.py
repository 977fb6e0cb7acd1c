"""Metrics for inventory positions (one product in one warehouse), based on recent demand and open orders.

The metrics are simple business rules that flag inventory for review. They are not a forecast or
a reorder recommendation.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import DateRange, days_before
from tallyhouse.functions.money import coalesce_zero, ratio, rounded_quotient, total
from tallyhouse.operators.relational import (
    with_columns,
    lookup_join,
    summarize,
    union_all,
)
from tallyhouse.warehouse.facts import IS_INVOICE, ORDERS, SALES
from tallyhouse.warehouse.star import StarSchema

# The governed inventory policy, in days.
DEMAND_LOOKBACK_DAYS = 90
TARGET_COVERAGE_DAYS = 60
COGS_LOOKBACK_DAYS = 365

POSITION_KEY = ("product_key", "warehouse_key")

_IS_DEMAND = f"{IS_INVOICE} AND quantity_signed > 0"
_DEMAND_UNITS = coalesce_zero("trailing_90d_invoice_units")
_DAYS_SINCE_LAST_SALE = "datediff(snapshot_date, last_positive_sale_date)"
# The excess quantity times DEMAND_LOOKBACK_DAYS. Unlike the unscaled excess, this is an exact decimal.
_SCALED_EXCESS = f"CAST(greatest(on_hand_quantity * {DEMAND_LOOKBACK_DAYS} - {_DEMAND_UNITS} * {TARGET_COVERAGE_DAYS}, 0) AS decimal(19,4))"

DEMAND_COLUMNS = {
    "trailing_90d_invoice_units": _DEMAND_UNITS,
    "average_daily_units_90d": ratio(_DEMAND_UNITS, str(DEMAND_LOOKBACK_DAYS)),
    "last_positive_sale_date": "last_positive_sale_date",
    "days_since_last_positive_sale": _DAYS_SINCE_LAST_SALE,
    "stock_coverage_days": ratio(
        "on_hand_quantity", _DEMAND_UNITS, DEMAND_LOOKBACK_DAYS
    ),
    "slow_moving_flag": f"coalesce({_DAYS_SINCE_LAST_SALE} >= {DEMAND_LOOKBACK_DAYS}, true)",
    "target_stock_quantity_60d": ratio(
        _DEMAND_UNITS, str(DEMAND_LOOKBACK_DAYS), TARGET_COVERAGE_DAYS
    ),
    "excess_quantity_60d": ratio(_SCALED_EXCESS, str(DEMAND_LOOKBACK_DAYS)),
    "excess_inventory_value_60d": total(
        rounded_quotient(
            f"CAST({_SCALED_EXCESS} * unit_cost_at_snapshot AS decimal(32,8))",
            str(DEMAND_LOOKBACK_DAYS),
            4,
        )
    ),
}
TURNOVER_COLUMNS = {
    "trailing_365d_cogs": coalesce_zero("trailing_365d_cogs"),
    "position_inventory_turnover": ratio(
        coalesce_zero("trailing_365d_cogs"), "positive_inventory_value"
    ),
}
AVAILABILITY_COLUMNS = {
    "open_order_quantity": coalesce_zero("open_order_quantity"),
    "stockout_risk_flag": f"{coalesce_zero('open_order_quantity')} > greatest(available_quantity, 0)",
}
SALES_COLUMNS = {**DEMAND_COLUMNS, **TURNOVER_COLUMNS}
LAST_SALE_COLUMNS = {"last_positive_sale_date", "days_since_last_positive_sale"}


def add_asset_value(snapshot_df: DataFrame) -> DataFrame:
    """Add the value of on-hand inventory. Negative stock is a risk, not a negative asset, and counts as 0."""
    value_expr = total(
        "round(greatest(on_hand_quantity, 0) * unit_cost_at_snapshot, 4)"
    )
    return with_columns(snapshot_df, positive_inventory_value=value_expr)


def aggregate_sales_activity(
    star: StarSchema, snapshot_dates: DateRange, columns: Collection[str]
) -> DataFrame:
    """Aggregate sales per position for the ``SALES_COLUMNS`` in ``columns``, relative to ``snapshot_dates``.

    Only positive invoiced quantities count as demand; returns do not affect it. Sales are read
    only as far back as the columns require, and costs only for the one-year turnover window.
    """

    def read_sales(date_range: DateRange, *extra_columns: str) -> DataFrame:
        return star.within(
            SALES, star.rows(SALES, extra_columns), SALES.date, [date_range]
        )

    in_demand_window = DateRange.trailing_days(
        DEMAND_LOOKBACK_DAYS, snapshot_dates.last
    ).contains("posting_date")
    agg_exprs = {
        "trailing_90d_invoice_units": f"sum(quantity_signed) FILTER (WHERE {_IS_DEMAND} AND {in_demand_window})",
        "last_positive_sale_date": f"max(posting_date) FILTER (WHERE {_IS_DEMAND})",
    }
    # Sales before the earliest snapshot's demand window cannot change the slow-moving flag.
    start_date = (
        days_before(snapshot_dates.first, DEMAND_LOOKBACK_DAYS - 1)
        if LAST_SALE_COLUMNS.isdisjoint(columns)
        else date.min
    )
    if TURNOVER_COLUMNS.keys().isdisjoint(columns):
        sales_df = read_sales(DateRange(start_date, snapshot_dates.last)).where(
            _IS_DEMAND
        )
    else:
        cogs_window = DateRange.trailing_days(COGS_LOOKBACK_DAYS, snapshot_dates.last)
        agg_exprs["trailing_365d_cogs"] = (
            f"sum(cogs_signed) FILTER (WHERE {cogs_window.contains('posting_date')})"
        )
        sales_df = read_sales(cogs_window, "cogs_signed")
        if start_date < cogs_window.first:
            sales_df = union_all(
                [
                    sales_df,
                    read_sales(
                        DateRange(start_date, days_before(cogs_window.first, 1))
                    ).where(_IS_DEMAND),
                ]
            )
    return summarize(sales_df, POSITION_KEY, **agg_exprs)


def add_sales_metrics(
    positions_df: DataFrame, activity_df: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Add the ``SALES_COLUMNS`` in ``columns``, using the matching output of ``aggregate_sales_activity``."""
    metric_exprs = {name: sql for name, sql in SALES_COLUMNS.items() if name in columns}
    return with_columns(
        lookup_join(positions_df, activity_df, POSITION_KEY, "left"), **metric_exprs
    )


def add_availability_metrics(positions_df: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``AVAILABILITY_COLUMNS``, flagging stockout risk where open orders exceed the available quantity."""
    open_lines_df = star.rows(ORDERS).where("outstanding_quantity > 0")
    open_quantity_df = summarize(
        open_lines_df, POSITION_KEY, open_order_quantity="sum(outstanding_quantity)"
    )
    return with_columns(
        lookup_join(positions_df, open_quantity_df, POSITION_KEY, "left"),
        **AVAILABILITY_COLUMNS,
    )
