"""Test measures, filters and inventory risk rules against manually calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse import (
    MONTH,
    QUARTER,
    YEAR,
    DateRange,
    FilterContext,
    drill_levels,
    evaluate,
)
from tallyhouse.operators.relational import constant_rows
from tallyhouse.semantic.catalog import KPIS
from tallyhouse.semantic.inventory_views import (
    inventory_by_category,
    inventory_position,
    inventory_risk_detail,
)
from tallyhouse.semantic.kpis import (
    format_kpis,
    build_kpi_lineage,
    kpi_reference,
    evaluate_kpis,
)
from tallyhouse.semantic.sales_views import (
    ExceptionThresholds,
    aggregate_by_entity,
    sales_margin_exceptions,
)
from tests.exports import TODAY
from tests.support import assert_same_rows, collect_as_dict

JUNE = FilterContext(DateRange(date(2024, 6, 1), date(2024, 6, 30)))


def test_inventory_risk_rules_at_boundary_values(export, model_of):
    for product, on_hand, available in [
        ("fresh", 10, 3),
        ("stale", 10, 3),
        ("oversold", -4, -4),
    ]:
        export.product(product, cost="2.5")
        export.add(
            "inventory_balance",
            product_id=product,
            on_hand_quantity=on_hand,
            available_quantity=available,
        )
    invoice = export.sale(
        product_id="fresh", quantity=10, day=TODAY - timedelta(days=89)
    )
    export.credit(invoice, product_id="fresh", quantity=10)
    export.sale(product_id="stale", quantity=10, day=TODAY - timedelta(days=90))
    export.sale(product_id="stale", quantity=10, day=TODAY + timedelta(days=1))
    for product, outstanding in [("fresh", 3), ("stale", 4), ("stale", -2)]:
        export.order(product_id=product, outstanding_quantity=outstanding)

    positions_df = inventory_position(model_of(export)).select(
        "product_key",
        "positive_inventory_value",
        "slow_moving_flag",
        "stock_coverage_days",
        "excess_inventory_value_60d",
        "stockout_risk_flag",
    )
    assert_same_rows(
        positions_df.collect(),
        [
            ("fresh", 25, False, 90.0, Decimal("8.3333"), False),
            ("stale", 25, True, None, 25, True),
            ("oversold", 0, True, None, 0, False),
        ],
    )


def test_slow_moving_lookback_is_relative_to_each_snapshot_date(export, model_of):
    snapshot_date = TODAY - timedelta(days=400)
    export.add("inventory_balance")
    for product, on_hand, days_since_sale in [
        ("sold before the count", 1, 89),
        ("idle before the count", 10, 90),
    ]:
        export.product(product)
        export.add(
            "inventory_balance",
            product_id=product,
            on_hand_quantity=on_hand,
            snapshot_date=snapshot_date,
        )
        export.sale(
            product_id=product,
            cost=5,
            day=snapshot_date - timedelta(days=days_since_sale),
        )
    model = model_of(export)

    assert evaluate(model, ["slow_moving_inventory_value"]).collect() == [(10,)]
    by_category_df = inventory_by_category(model).select(
        "slow_moving_inventory_value", "trailing_365d_cogs"
    )
    assert by_category_df.collect() == [(10, 0)]


def test_turnover_is_available_when_positions_are_materialized_without_it(
    export, model_of
):
    export.add("inventory_balance", on_hand_quantity=4)
    for cost, days_ago in [(6, 364), (100, 365)]:
        export.sale(cost=cost, day=TODAY - timedelta(days=days_ago))
    model = model_of(export)
    model.pin_positions()
    detail_df = inventory_risk_detail(model).select(
        "days_since_last_positive_sale", "position_inventory_turnover"
    )
    assert detail_df.collect() == [(364, 1.5)]


def test_reference_and_report_kpis_differ_as_documented_in_catalog(export, model_of):
    export.customer("gets only free goods")
    export.sale(net=100, cost=60, day=date(2024, 1, 31))
    export.sale(net=0, customer_id="gets only free goods", day=date(2024, 1, 31))
    export.add("inventory_balance", on_hand_quantity=5)
    model = model_of(export)

    reference = collect_as_dict(kpi_reference(model), "kpi_id", "numeric_value")
    reported = collect_as_dict(evaluate_kpis(model), "kpi_id", "numeric_value")
    differences = {
        kpi: (reference[kpi], reported[kpi])
        for kpi in KPIS
        if reference[kpi] != reported[kpi]
    }
    assert differences == {
        "gross_margin_pct": (40, 0.4),
        "active_customers": (2, 1),
        "stock_coverage_days": (0, None),
    }


def test_filter_applies_only_to_facts_with_its_dimension(export, model_of):
    export.customer("C2", customer_group="Retail")
    export.master("warehouse", "W2")
    export.sale(net=10, cost=4, customer_id="C2")
    export.sale(net=20, cost=6, customer_id="C2", day=date(2024, 1, 1))
    export.sale(net=40, cost=9)
    export.add("inventory_balance", on_hand_quantity=5)
    export.add("inventory_balance", on_hand_quantity=70, warehouse_id="W2")

    context = JUNE.only(customer_group="Retail").excluding(warehouse_name="W2")
    result_df = evaluate(
        model_of(export),
        ["net_sales", "inventory_value", "inventory_turnover"],
        context=context,
    )
    assert result_df.collect() == [(10, 5, 2.0)]


@pytest.mark.parametrize(
    ("context", "net_sales"),
    [
        (FilterContext().only(customer_group=None), 1),
        (FilterContext().only(customer_group=["O'Hara", None]), 3),
        (FilterContext().excluding(customer_group="O'Hara"), 5),
        (FilterContext().excluding(customer_group=None), 6),
        (FilterContext().only(customer_group=[]), 0),
    ],
)
def test_filters_are_null_safe(export, model_of, context, net_sales):
    for net, group in [(1, None), (2, "O'Hara"), (4, "Trade")]:
        export.customer(f"C-{net}", customer_group=group)
        export.sale(net=net, customer_id=f"C-{net}")
    assert evaluate(model_of(export), ["net_sales"], context=context).collect() == [
        (net_sales,)
    ]


def test_subtotals_recompute_ratios_and_include_lapsed_customers_in_prior_year(
    export, model_of
):
    for name in ("C2", "lapsed"):
        export.customer(name)
    export.sale(net=100, cost=50)
    export.sale(net=300, cost=270, customer_id="C2")
    export.sale(net=50, day=date(2023, 6, 15))
    export.sale(net=150, day=date(2023, 6, 15), customer_id="lapsed")
    matrix_df = evaluate(
        model_of(export),
        ["gross_margin", "sales_growth"],
        drill_levels("customer_name"),
        JUNE,
    )
    assert_same_rows(
        matrix_df.collect(),
        [(0, None, 0.2, 1.0), (1, "C1", 0.5, 1.0), (1, "C2", 0.1, None)],
    )


def test_monthly_grain_aligns_prior_year_sales_and_repeats_inventory_value(
    export, model_of
):
    for net, day in [
        (10, date(2022, 2, 1)),
        (20, date(2023, 3, 31)),
        (30, date(2024, 2, 29)),
        (40, date(2024, 3, 1)),
    ]:
        export.sale(net=net, day=day)
    export.add("inventory_balance", on_hand_quantity=5)
    year_to_date = FilterContext(DateRange(date(2024, 1, 1), TODAY))
    monthly_df = evaluate(
        model_of(export),
        ["net_sales", "net_sales_py", "inventory_value"],
        [MONTH],
        year_to_date,
    )
    assert_same_rows(
        monthly_df.collect(),
        [(date(2024, 2, 1), 30, None, 5), (date(2024, 3, 1), 40, 20, 5)],
    )


def test_quarterly_and_yearly_growth_use_matching_prior_year_period(export, model_of):
    for net, day in [
        (10, date(2023, 2, 1)),
        (500, date(2023, 11, 1)),
        (15, date(2024, 1, 5)),
        (15, date(2024, 3, 5)),
    ]:
        export.sale(net=net, day=day)
    model = model_of(export)
    first_half = FilterContext(DateRange(date(2024, 1, 1), TODAY))
    measures = ["net_sales", "sales_growth", "active_customers"]

    quarterly_df = evaluate(model, measures, [QUARTER], first_half, keep_empty=True)
    assert_same_rows(
        quarterly_df.collect(),
        [(date(2024, 1, 1), 30, 2.0, 1), (date(2024, 4, 1), 0, None, 0)],
    )
    assert evaluate(model, measures, [YEAR], first_half).collect() == [
        (date(2024, 1, 1), 30, 2.0, 1)
    ]


def test_orders_can_be_filtered_by_promised_delivery_date(export, model_of):
    export.order(day=date(2024, 5, 30), promised_delivery_date=date(2024, 6, 2))
    model = model_of(export)
    assert evaluate(model, ["order_count"], context=JUNE).collect() == [(0,)]
    assert evaluate(
        model, ["order_count"], context=JUNE.orders_dated_by("promised")
    ).collect() == [(1,)]


def test_margin_exception_requires_strictly_exceeding_threshold(export, model_of):
    for name, cost in [
        ("exactly five below", 65),
        ("further below", "65.01"),
        ("above", "49.99"),
    ]:
        export.customer(name)
        export.sale(net=100, cost=cost, customer_id=name)
    totals_df = aggregate_by_entity(model_of(export))
    assert collect_as_dict(
        sales_margin_exceptions(totals_df), "entity_key", "exception_count"
    ) == {"further below": 1}
    assert (
        sales_margin_exceptions(totals_df, ExceptionThresholds(margin_points=4)).count()
        == 2
    )
    assert (
        sales_margin_exceptions(
            totals_df, ExceptionThresholds(material_share=Decimal("0.34"))
        ).count()
        == 0
    )


def test_format_kpis_renders_display_text(spark):
    cases = [
        ("net_sales", 1234567.125, "€1,234,567.13"),
        ("gross_profit", -0.004, "€0.00"),
        ("return_value", -1234.5, "-€1,234.50"),
        ("gross_margin_pct", 12.35, "12.4%"),
        ("sales_growth_pct", -1234.56, "-1234.6%"),
        ("units_sold", 2500.5, "2,501"),
        ("inventory_turnover", 1234.005, "1234.01"),
        ("stock_coverage_days", 0, "0.0"),
        ("average_order_value", None, None),
    ]
    kpi_rows = ({"kpi_id": kpi, "numeric_value": value} for kpi, value, _ in cases)
    kpis_df = constant_rows(spark, kpi_rows, "kpi_id string, numeric_value double")
    assert collect_as_dict(format_kpis(kpis_df), "kpi_id", "display_text") == {
        kpi: text for kpi, _, text in cases
    }


def test_lineage_profile_exposes_stale_cost_data(export, model_of):
    for day, cost in [(date(2024, 1, 5), 6), (date(2024, 2, 5), -2), (TODAY, None)]:
        export.sale(day=day, cost=cost)
    cost_profile = (
        build_kpi_lineage(model_of(export))
        .where("kpi_id = 'gross_profit' AND source_field = 'cogs_signed'")
        .first()
    )
    assert cost_profile[-7:] == (3, 1, 1, -2, 6, date(2024, 1, 5), date(2024, 2, 5))
