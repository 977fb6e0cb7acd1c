"""Time-based measure views: monthly totals, prior-year comparison, and orders by date role."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import year_month
from tallyhouse.functions.money import growth, coalesce_zero
from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import summarize, with_scalar_struct
from tallyhouse.semantic.context import ORDER_DATE_ROLES, UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.grouping import MONTH
from tallyhouse.semantic.measures import FORMULAS, get_required_aggregates
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.warehouse.facts import ORDERS

HELPER_MEASURES = (
    "gross_sales",
    "net_sales",
    "cogs",
    "ordered_net_value",
    "invoice_sales",
    "credit_memo_sales",
    "net_sales_py",
    "cogs_ttm",
)


def base_measures_by_month(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return the helper measures used by the KPIs for each month and warehouse with sales or orders."""
    monthly_df = evaluate(model, HELPER_MEASURES, [MONTH, "warehouse_id"], context)
    return monthly_df.selectExpr(
        f"{year_month(MONTH)} AS year_month", "warehouse_id", *HELPER_MEASURES
    )


def prior_year_daily_sales(model: SemanticModel) -> DataFrame:
    """Return daily and prior-year net sales for each warehouse with sales, over the full date range."""
    daily_df = pin(
        evaluate(model, ["net_sales"], ["warehouse_id", "posting_date"]).toDF(
            "warehouse_id", "day", "net"
        )
    )
    date_range_df = summarize(
        daily_df, first_day="unix_date(min(day))", last_day="unix_date(max(day))"
    )
    date_spine_df = (
        with_scalar_struct(daily_df.select("warehouse_id").distinct(), date_range_df)
        .selectExpr(
            "warehouse_id",
            "explode(sequence(overall.first_day, overall.last_day)) AS epoch_day",
        )
        .selectExpr("warehouse_id", "date_from_unix_date(epoch_day) AS full_date")
        .selectExpr("*", "add_months(full_date, -12) AS prior_date")
    )
    current_year_df = daily_df.toDF("warehouse_id", "full_date", "net")
    prior_year_df = daily_df.toDF("warehouse_id", "prior_date", "net_sales_py")
    joined_df = date_spine_df.join(
        current_year_df, ["warehouse_id", "full_date"], "left"
    )
    return joined_df.join(
        prior_year_df, ["warehouse_id", "prior_date"], "left"
    ).selectExpr(
        "full_date",
        "warehouse_id",
        f"{coalesce_zero('net')} AS net_sales",
        "prior_date",
        "net_sales_py",
        f"{growth(coalesce_zero('net'), 'net_sales_py')} AS sales_growth",
    )


def orders_by_date_role(model: SemanticModel) -> DataFrame:
    """Aggregate orders by month for each date role: order date and promised delivery date.

    Both roles are computed in a single scan.
    """
    measures = [
        "order_count",
        "ordered_net_value",
        "average_order_value",
        "outstanding_quantity",
    ]
    roles = ", ".join(
        f"'{role}', trunc({date_column}, 'month')"
        for role, date_column in ORDER_DATE_ROLES.items()
    )
    df = model.rows(ORDERS, []).selectExpr(
        "*", f"stack({len(ORDER_DATE_ROLES)}, {roles}) AS (date_role, {MONTH})"
    )
    aggregates = {
        name: aggregate.sql()
        for name, aggregate in get_required_aggregates(measures).items()
    }
    return summarize(df, ["date_role", MONTH], **aggregates).selectExpr(
        "date_role",
        f"{year_month(MONTH)} AS year_month",
        *(f"{FORMULAS.get(name, name)} AS {name}" for name in measures),
    )
