"""Tests for star schema business rules, using manually calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse import DateRange
from tallyhouse.warehouse.dimensions import dim_date
from tallyhouse.warehouse.facts import MOVEMENTS, SALES, find_unresolved_sales_lines
from tallyhouse.warehouse.star import VirtualStarSchema
from tests.support import assert_same_rows, collect_as_dict, settings


def test_credits_are_negative_and_cost_corrections_are_summed(export, erp_of):
    invoice = export.sale(net=90, discount=10, quantity=5, cost=40)
    correction = export.add(
        "value_entry",
        document_type="sales_invoice",
        document_no=invoice,
        cost_amount_actual=2,
    )
    export.rows["value_entry"].append(correction)
    export.rows["sales_invoice_line"] *= 3
    export.credit(invoice, net=18, discount_amount=2)

    measures = [
        "quantity_signed",
        "gross_sales_signed",
        "discount_signed",
        "net_sales_signed",
        "cogs_signed",
    ]
    sales_df = (
        VirtualStarSchema(erp_of(export))
        .rows(SALES, measures)
        .select("salesperson_id", *measures)
    )
    assert_same_rows(
        sales_df.collect(), [("S1", 5, 100, 10, 90, 42), ("S1", -1, -20, -2, -18, 0)]
    )


def test_unresolved_sales_lines_report_first_failure_reason(export, erp_of):
    export.product("uncategorized", product_category_id=None)
    export.sale(net=1)
    export.sale(net=2, customer_id=None, product_id=None)
    export.sale(net=3, product_id="uncategorized")
    export.sale(net=4, warehouse_id="S1")
    export.credit("no such invoice", net=5)
    export.add(
        "sales_invoice_line", sales_invoice_id="no such header", net_line_amount=6
    )
    erp = erp_of(export)

    reasons = collect_as_dict(
        find_unresolved_sales_lines(erp), "net_sales_signed", "reason"
    )
    assert reasons == {
        2: "customer",
        3: "product",
        4: "warehouse",
        -5: "salesperson",
        6: "header",
    }
    assert VirtualStarSchema(erp).rows(SALES).select("net_sales_signed").collect() == [
        (1,)
    ]


def test_inventory_value_sign_follows_movement_direction_not_cost_sign(export, erp_of):
    cases = [
        ("sale", -1, 7, -7),
        ("transfer_out", -1, -7, -7),
        ("sales_return", 1, -7, 7),
        ("sales_return", 0, -7, 0),
        ("SALE", -1, 7, 0),
    ]
    expected = {}
    for entry_type, quantity, cost, expected_value in cases:
        entry = export.add(
            "inventory_ledger_entry", entry_type=entry_type, quantity=quantity
        )
        entry_id = entry["inventory_ledger_entry_id"]
        export.add(
            "value_entry", inventory_ledger_entry_id=entry_id, cost_amount_actual=cost
        )
        expected[entry_id] = expected_value
    movements_df = VirtualStarSchema(erp_of(export)).rows(MOVEMENTS)
    assert (
        collect_as_dict(
            movements_df, "inventory_ledger_entry_id", "inventory_value_movement_signed"
        )
        == expected
    )


def test_latest_sales_date_ignores_unresolved_lines(export, erp_of):
    export.sale(day=date(2023, 1, 5))
    export.sale(day=date(2024, 6, 1), product_id="unknown")
    assert VirtualStarSchema(erp_of(export)).latest_sales_date() == date(2023, 1, 5)


@pytest.mark.parametrize(
    ("product", "latest"), [("P1", date(2024, 8, 3)), ("unknown", date(2024, 6, 1))]
)
def test_latest_sales_date_includes_later_credit_only_if_resolved(
    export, erp_of, product, latest
):
    export.credit(
        export.sale(day=date(2024, 6, 1)), day=date(2024, 8, 3), product_id=product
    )
    assert VirtualStarSchema(erp_of(export)).latest_sales_date() == latest


def test_date_range_filter_handles_out_of_order_document_numbers(export, erp_of):
    days = [date(2024, month, day) for day in (20, 5) for month in (3, 1, 4, 2, 6, 5)]
    for net, day in enumerate(days, start=1):
        export.credit(export.sale(net=net, cost=net, day=day), net=net, day=day)
    star = VirtualStarSchema(erp_of(export))
    period = DateRange(date(2024, 2, 10), date(2024, 4, 10))

    filtered_df = star.within(
        SALES, star.rows(SALES, ["cogs_signed"]), SALES.date, [period]
    )
    expected_amounts = [
        net
        for net, day in enumerate(days, start=1)
        if period.first <= day <= period.last
    ]
    assert_same_rows(
        filtered_df.select("net_sales_signed", "cogs_signed").collect(),
        [(net, net) for net in expected_amounts]
        + [(-net, 0) for net in expected_amounts],
    )


def test_dim_date_includes_day_skipped_by_session_time_zone(spark, export, erp_of):
    export.order(day=date(2011, 12, 29), promised_delivery_date=date(2012, 1, 1))
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        date_rows = (
            dim_date(erp_of(export))
            .select("date_key", "day_name", "iso_week", "is_weekend")
            .collect()
        )
    assert sorted(date_rows) == [
        (20111229, "Thursday", 52, False),
        (20111230, "Friday", 52, False),
        (20111231, "Saturday", 52, True),
        (20120101, "Sunday", 52, True),
    ]
