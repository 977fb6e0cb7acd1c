"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import year_month
from tallyhouse.functions.money import ratio
from tallyhouse.operators.relational import aliased_columns, summarize
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.warehouse.facts import ORDERS, SALES

# 2**14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SKETCH_AGGREGATES = {
    "line_count": "sum(line_count)",
    "active_customers": "hll_sketch_estimate(hll_union_agg(customers))",
}


def build_customer_sketches(model: SemanticModel) -> DataFrame:
    """Build a HyperLogLog sketch of active customers for each month and category.

    Aggregating any subset of these rows with ``SKETCH_AGGREGATES`` counts each customer once. Sketches
    use customer IDs rather than surrogate keys, so they can be merged across warehouse builds.
    """
    sales = model.rows(SALES, ["category_code", "customer_id"]).where(
        "net_sales_signed != 0"
    )
    sketches = summarize(
        sales,
        ["trunc(posting_date, 'month') AS month_start", "category_code"],
        line_count="count(*)",
        customers=f"hll_sketch_agg(xxhash64(customer_id), {_HLL_LG_CONFIG_K})",
    )
    return sketches.selectExpr(
        f"{year_month('month_start')} AS year_month",
        "category_code",
        "line_count",
        "customers",
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate active customers at four grains: month and category, month, category, and grand total."""
    grain = "array('month_category', 'month', 'category', 'all')[int(grouping_id())]"
    estimates = sketches.cube("year_month", "category_code").agg(
        *aliased_columns({"grain": grain, **SKETCH_AGGREGATES})
    )
    return estimates.selectExpr("grain", "* EXCEPT (grain)")


def estimate_order_value_quantiles(model: SemanticModel) -> DataFrame:
    """Compute the exact mean and approximate p50, p90 and p99 of order value by year and customer group."""
    orders = summarize(
        model.rows(ORDERS, ["customer_group"]),
        ["sales_order_id", "year(order_date) AS order_year", "customer_group"],
        order_value="sum(net_order_amount)",
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    group_stats = summarize(
        orders,
        ["order_year", "customer_group"],
        order_count="count(*)",
        average_order_value=ratio("sum(order_value)", "count(*)"),
        quantiles=f"percentile_approx(order_value, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]
    return group_stats.selectExpr("* EXCEPT (quantiles)", *quantile_exprs)
