"""Validate the KPIs and reconcile the published views against them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.money import TOLERANCE, ratio
from tallyhouse.operators.relational import summarize, union_all
from tallyhouse.quality.comparison import compare, figures
from tallyhouse.semantic.catalog import EXECUTIVE_KPI_IDS, KPIS
from tallyhouse.warehouse.facts import SALES, SNAPSHOT
from tallyhouse.warehouse.star import StarSchema

_MARGIN_SUMS = ("net_sales", "gross_profit", "discount_value", "return_value")
_STOCK_SUMS = (
    "inventory_value",
    "slow_moving_inventory_value",
    "excess_inventory_value",
)
_STOCK_RATIOS = {
    "inventory_turnover": ratio("sum(trailing_365d_cogs)", "sum(inventory_value)"),
    "stock_coverage_days": "try_divide(double(sum(on_hand_quantity)), sum(average_daily_units_90d))",
}
# KPIs that each view must reconcile to. The count of at-risk products is not additive across warehouses.
_KPIS_BY_VIEW = {
    "sales_margin_monthly": _MARGIN_SUMS,
    "sales_margin_drivers": _MARGIN_SUMS,
    "executive_category": (
        "net_sales",
        "gross_profit",
        *_STOCK_SUMS,
        "stockout_risk_sku_count",
    ),
    "inventory_by_category": (*_STOCK_SUMS, *_STOCK_RATIOS, "stockout_risk_sku_count"),
    "inventory_by_warehouse": (*_STOCK_SUMS, *_STOCK_RATIOS),
}


def reconcile_semantic_layer(
    star: StarSchema, kpi_rows: DataFrame, positions: DataFrame
) -> DataFrame:
    """Check that each governed KPI has exactly one valid value and that inventory positions match the warehouse."""
    expected_ids = f"array({', '.join(map(repr, KPIS))})"
    actual_ids = "collect_set(kpi_id)"
    risk_conditions = [
        "slow_moving_flag",
        "stockout_risk_flag",
        "excess_inventory_value_60d > 0",
    ]
    screening_columns = (
        "positive_inventory_value, excess_inventory_value_60d, average_daily_units_90d"
    )
    metrics = [
        figures(
            "actual",
            "kpis",
            kpi_rows,
            "double",
            kpi_count="count(*)",
            kpi_unique_ids=f"count(*) - size({actual_ids})",
            kpi_id_set=f"size(array_except({expected_ids}, {actual_ids})) + size(array_except({actual_ids}, {expected_ids}))",
            kpi_values_available="count_if(numeric_value IS NULL OR abs(numeric_value) >= double('inf'))",
            gross_profit="sum(numeric_value) FILTER (WHERE kpi_id = 'gross_profit')",
        ),
        figures(
            "expected",
            "kpis",
            star.rows(SALES, ["cogs_signed"]),
            "double",
            kpi_count=str(len(KPIS)),
            gross_profit="sum(net_sales_signed) - sum(cogs_signed)",
        ),
        figures(
            "actual",
            "positions",
            positions,
            "double",
            inventory_position_grain="count(*)",
            screening_values_non_negative=f"count_if(least({screening_columns}) < 0)",
            patterns_present=" + ".join(
                f"int(count_if({condition}) = 0)" for condition in risk_conditions
            ),
        ),
        figures(
            "expected",
            "positions",
            star.rows(SNAPSHOT),
            "double",
            inventory_position_grain="count(*)",
        ),
    ]
    return compare(metrics, "double").selectExpr(
        "measure AS check_name",
        "actual",
        "expected",
        f"abs(actual - expected) <= {TOLERANCE} AS passed",
    )


def reconcile_report_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the KPIs aggregated from each view with their reference values."""

    def aggregate_view_kpis(name: str) -> DataFrame:
        view = (
            views[name].where("entity_type = 'category'")
            if name == "sales_margin_drivers"
            else views[name]
        )
        map_entries = (
            f"'{kpi}', double({_STOCK_RATIOS.get(kpi, f'sum({kpi})')})"
            for kpi in _KPIS_BY_VIEW[name]
        )
        totals = summarize(
            view, has_rows="count(*) > 0", figures=f"map({', '.join(map_entries)})"
        )
        return totals.selectExpr(
            f"'{name}' AS view_name", "has_rows", "explode(figures) AS (kpi_id, figure)"
        )

    actual = "coalesce(figure, 0D)"
    expected = "coalesce(numeric_value, 0D)"
    return (
        union_all(map(aggregate_view_kpis, _KPIS_BY_VIEW))
        .join(views["kpi_reference"], ["kpi_id"], "left")
        .selectExpr(
            "view_name",
            "kpi_id",
            f"{actual} AS actual",
            f"{expected} AS expected",
            f"has_rows AND abs({actual} - {expected}) <= {TOLERANCE} AS passed",
        )
    )


def check_view_invariants(views: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each view's invariants: coverage, ranks, and consistency between flags and their counts."""

    def count_flags(*flags: str) -> str:
        return " + ".join(f"int({flag})" for flag in flags)

    negative_stock_count = f"count_if(least({', '.join(_STOCK_SUMS)}) < 0)"
    exception_flag_count = count_flags(
        "low_margin_flag", "high_discount_flag", "high_return_flag"
    )
    attention_flag_count = count_flags(
        "low_margin_flag", "excess_inventory_flag", "availability_risk_flag"
    )
    risk_flag_count = count_flags(
        "slow_moving_flag", "excess_inventory_value > 0", "stockout_risk_flag"
    )
    checks_by_view = {
        "sales_margin_monthly": {
            "twelve_months": "greatest(12 - count(*), 0)",
            "plausible_margins": "count_if(abs(gross_margin_pct) > 1000)",
        },
        "sales_margin_drivers": {
            "three_types_with_a_leader": "3 - size(collect_set(IF(net_sales_rank = 1, entity_type, NULL)))"
        },
        "sales_margin_exceptions": {
            "material_and_flagged": "count_if(NOT material_sales_flag OR exception_count < 1)",
            "signal_counts": f"count_if(exception_count != {exception_flag_count})",
        },
        "executive_kpi": {
            "eleven_distinct_kpis": f"abs({len(EXECUTIVE_KPI_IDS)} - count(*)) + count(*) - size(collect_set(kpi_id))"
        },
        "executive_category": {"no_negative_values": negative_stock_count},
        "executive_attention": {
            "material_and_flagged": "count_if(NOT material_flag OR attention_signal_count < 1)",
            "signal_counts": f"count_if(attention_signal_count != {attention_flag_count})",
        },
        "inventory_by_category": {"no_negative_values": negative_stock_count},
        "inventory_by_warehouse": {"no_negative_values": negative_stock_count},
        "inventory_risk_detail": {
            "one_row_per_position": "count(*)",
            "no_negative_values": "count_if(least(inventory_value, excess_inventory_value) < 0)",
            "signal_counts": f"count_if(risk_signal_count != {risk_flag_count})",
            "attention_flags": """count_if(availability_attention_flag != stockout_risk_flag
                OR working_capital_attention_flag != (slow_moving_flag OR excess_inventory_value > 0))""",
        },
    }
    metrics = [
        figures("actual", name, views[name], "bigint", **checks)
        for name, checks in checks_by_view.items()
    ]
    positions = views["inventory_position"]
    metrics.append(
        figures(
            "expected",
            "inventory_risk_detail",
            positions,
            "bigint",
            one_row_per_position="count(*)",
        )
    )
    return compare(metrics, "bigint").selectExpr(
        "subject AS view_name",
        "measure AS check_name",
        "abs(actual - expected) AS failures",
        "actual = expected AS passed",
    )
