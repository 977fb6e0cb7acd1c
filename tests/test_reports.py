"""Test report pages against a persisted warehouse with user-selected filters."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse import DateRange, FilterContext
from tallyhouse.operators.relational import constant_rows
from tallyhouse.plans.publishing import publish_pages, visual_table_name
from tallyhouse.plans.queries import publish_report_page
from tallyhouse.reports import formatting, sales
from tallyhouse.reports.pages import PAGES
from tests.support import assert_same_rows, collect_as_dict

FILTERS = FilterContext(DateRange(date(2024, 2, 1), date(2024, 12, 15))).excluding(
    customer_group="trade", warehouse_name="Uplands Depot"
)


def test_inventory_pages_keep_only_product_and_warehouse_filters():
    assert PAGES["inventory_overview"].carry_over(FILTERS) == FilterContext().excluding(
        warehouse_name="Uplands Depot"
    )
    assert PAGES["margin_discount"].carry_over(FILTERS) == FILTERS


def test_publish_pages_ignores_inapplicable_filters_and_preserves_other_pages(
    export, model_of, store
):
    export.master("warehouse", "W2")
    for warehouse, on_hand in (("W1", 20), ("W2", 500)):
        export.add(
            "inventory_balance", warehouse_id=warehouse, on_hand_quantity=on_hand
        )
        export.sale(net=100, cost=60, warehouse_id=warehouse)
    model = model_of(export)
    w1_filter = FilterContext().only(warehouse_name="W1")
    no_sales_filter = w1_filter.only(customer_group="nobody").during(
        DateRange(date(2001, 1, 1), date(2001, 1, 31))
    )
    first = publish_pages(
        model, ["inventory_overview", "margin_discount"], store, no_sales_filter
    )
    second = publish_pages(model, ["margin_discount"], store, w1_filter)

    inventory_table = visual_table_name("inventory_overview", "inventory_kpi_cards")
    margin_table = "margin_discount__margin_kpi_cards"
    assert second[inventory_table].where("grain = 'all'").select(
        "inventory_value", "inventory_turnover"
    ).collect() == [(20, 3)]
    assert second.paths(inventory_table) == first.paths(inventory_table)
    assert [
        snapshot[margin_table].first().gross_profit for snapshot in (first, second)
    ] == [0, 40]
    assert first.notes == {
        "inventory_overview": w1_filter.as_json(),
        "margin_discount": no_sales_filter.as_json(),
    }
    assert second.notes["margin_discount"]["selections"] == [
        {"attribute": "warehouse_name", "only": ["W1"]}
    ]


def test_page_highlights_lowest_margin_exception(export, model_of):
    for name, net, cost in [
        ("sound", 1000, 100),
        ("weak", 100, 60),
        ("weakest", 100, 90),
    ]:
        export.customer(name)
        export.sale(net=net, cost=cost, customer_id=name)
    exceptions_df = PAGES["margin_discount"].show(
        "customer_margin_attention", model_of(export)
    )
    assert collect_as_dict(exceptions_df, "customer_name", "low_margin_attention") == {
        "weak": False,
        "weakest": True,
    }


def test_monthly_trend_includes_months_without_sales(export, model_of):
    export.sale(net=10, day=date(2023, 5, 2))
    export.sale(net=30)
    trend = sales.monthly_trend(model_of(export)).collect()
    assert len(trend) == 12
    assert trend[-3:] == [
        ("2024-04", 0, 0, None),
        ("2024-05", 0, 0, -1.0),
        ("2024-06", 30, 30, None),
    ]


def test_formatting_rules_compare_rows_within_same_level(spark):
    cells = [(0, 5.0), (1, -1.0), (1, 0.0), (1, 1.0), (1, 3.0), (1, None)]
    formatted_df = formatting.add_highlight_columns(
        constant_rows(
            spark,
            ({"level": level, "x": x} for level, x in cells),
            "level int, x double",
        ),
        sign=formatting.diverging_sign("x"),
        heat=formatting.heatmap_scale("x"),
        low=formatting.highlight_low("x"),
        high=formatting.highlight_high("x"),
        nonzero=formatting.highlight_nonzero("x"),
    )
    assert_same_rows(
        formatted_df.collect(),
        [
            (0, 5.0, 1, None, False, False, True),
            (1, -1.0, -1, 0.0, True, False, True),
            (1, 0.0, 0, 0.25, True, False, False),
            (1, 1.0, 1, 0.5, False, False, True),
            (1, 3.0, 1, 1.0, False, True, True),
            (1, None, None, None, False, False, False),
        ],
    )
