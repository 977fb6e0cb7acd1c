"""End-to-end query tests on small datasets with manually calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest

from tallyhouse.operators.execution import run_concurrently
from tests.exports import TODAY, ExportBuilder
from tests.support import discover_queries, assert_same_rows

A_YEAR_AGO = date(2023, 6, 30)
MAY = date(2024, 5, 31)
LEDGER = "inventory_ledger_entry"

EXPECTED = {
    "stock_roll_forward": [
        ("P1", "W1", "2023-06", 0, 10, 0, 10, 20, 20),
        ("P1", "W1", "2024-05", 10, 0, 14, -4, -28, -8),
        ("P1", "W1", "2024-06", -4, 314, 0, 310, 628, 620),
    ],
    "turnover_on_average_stock": [
        ("P1", "W1", (334 * 10 + 30 * 0 + 310) / 365, 20, 60, 3)
    ],
    "order_to_return_trace": [("L1", "ORD-1", 10000, 9, 100, 1, 20, 80, TODAY, True)],
    "category_tree_sales": [
        ("G0", "G0", 2, 0, 120, 50, 1),
        ("G1", "G1", 1, 120, 120, 50, 1),
    ],
    "base_measures_by_month": [
        ("2023-06", "W1", 40, 40, 10, 0, 40, 0, None, 60),
        ("2024-05", "W1", 0, 0, 0, 150, 0, 0, None, 60),
        ("2024-06", "W1", 105, 80, 60, 0, 100, -20, 40, 60),
    ],
    "orders_by_date_role": [
        ("order", "2024-05", 1, 150, 150, 3),
        ("promised", "2024-06", 1, 150, 150, 3),
    ],
    "sales_margin_monthly": [
        (date(2023, 6, 1), "2023-06", 40, 30, 75, 4, 0, 0, 0, 0, 1, 0, None),
        (
            date(2024, 6, 1),
            "2024-06",
            80,
            20,
            25,
            8,
            25,
            2500 / 105,
            20,
            20,
            1,
            0,
            None,
        ),
    ],
    "executive_category": [
        ("G1", "G1", 120, 50, 5000 / 120, 2500 / 145, 2000 / 140, 60, 0, 48, 1, 0.8)
    ],
    "inventory_by_warehouse": [
        ("W1", "W1", "W1", "x", 60, 60, 1, 30, 0.1, 300, 0, 48, 1, 1)
    ],
    "position_attention_table": [
        ("G1", "P1", "W1", 60, 300, 48, 1, 2, 3, 0, False, True)
    ],
    "stg_value_movement": [
        (
            f"V{number}",
            number,
            f"E{number}",
            "P1",
            "W1",
            TODAY,
            "x",
            cost,
            0,
            0,
            "x",
            "x",
            10000,
        )
        for number, cost in enumerate([20, 28, 628])
    ],
    "stream_monthly_sales": [
        ("2023-06", "W1", 40, 0, 40, 0, 4, 1),
        ("2024-06", "W1", 100, 20, 80, 25, 8, 2),
    ],
}


def collect_query_results(spark, export_dir: str, query_names) -> dict[str, list]:
    def run_query(name: str) -> list:
        return discover_queries()[name](spark, export_dir).collect()

    return run_concurrently(
        spark, {name: partial(run_query, name) for name in query_names}
    )


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory) -> dict[str, list]:
    """Return query results for a single product with a unit cost of 2.

    The product was sold a year ago, ordered in May, and invoiced and partially returned today.
    """
    export = ExportBuilder.with_masters()
    export.rows["master_record"][-1]["parent_id"] = "G0"
    export.master("product_category", "G0")
    export.rows["erp_product"][0]["standard_unit_cost"] = 2
    export.sale(net=40, day=A_YEAR_AGO, quantity=4, cost=10)
    export.order(
        MAY,
        sales_order_line_id="L1",
        net_line_amount=150,
        outstanding_quantity=3,
        invoiced_quantity=10,
    )
    export.credit(
        export.sale(net=100, quantity=9, discount=25, cost=60, source_order_no="ORD-1"),
        net=20,
    )
    export.add("inventory_balance", on_hand_quantity=30, available_quantity=2)
    movements = [
        (A_YEAR_AGO, "purchase_receipt", 10),
        (MAY, "sale", -14),
        (TODAY, "purchase_receipt", 314),
    ]
    for i, (day, entry_type, quantity) in enumerate(movements):
        join_key = {"inventory_ledger_entry_id": f"E{i}"}
        cost = 2 * abs(quantity)
        export.add(
            LEDGER,
            **join_key,
            posting_date=day,
            entry_type=entry_type,
            quantity=quantity,
        )
        export.add(
            "value_entry",
            **join_key,
            value_entry_id=f"V{i}",
            value_entry_no=i,
            cost_amount_actual=cost,
        )
    return collect_query_results(
        spark,
        export.write(tmp_path_factory.mktemp("example")),
        [*EXPECTED, "prior_year_daily_sales"],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(answers, name):
    assert_same_rows(answers[name], EXPECTED[name])


def test_daily_sales_are_compared_with_same_date_in_prior_year(answers):
    sales_by_date = {
        row.full_date: row[2:] for row in answers["prior_year_daily_sales"]
    }
    assert sorted(sales_by_date) == [
        A_YEAR_AGO + timedelta(offset) for offset in range(367)
    ]
    assert sales_by_date[TODAY] == (80, A_YEAR_AGO, 40, 1)
    assert sales_by_date[date(2024, 2, 29)] == (0, date(2023, 2, 28), None, None)


def test_attention_flags_at_threshold_boundaries(spark, export, tmp_path):
    """Sales total 10,000 at a 50% margin and inventory value is 100,000. Target stock is 60 for demand of 90 units."""
    categories = {
        "two percent of sales": (200, 200, 0),
        "just under two percent": (199, 199, 0),
        "five points below": (1000, 550, 0),
        "over five points below": (1000, 551, 0),
        "a quarter in excess": (1000, 500, 80),
        "under a quarter in excess": (1000, 500, 79),
        "two percent of stock": (0, 0, 2000),
        "under two percent of stock": (0, 0, 1999),
        "the rest": (5601, 2500, 95_842),
    }
    for name, (net, cost, on_hand) in categories.items():
        export.master("product_category", name)
        export.product(name, product_category_id=name)
        export.sale(
            net=net,
            cost=cost,
            quantity=900_000 if name == "the rest" else 90,
            product_id=name,
        )
        export.add("inventory_balance", product_id=name, on_hand_quantity=on_hand)
    for rows in collect_query_results(
        spark,
        export.write(tmp_path),
        ["executive_attention", "category_attention_table"],
    ).values():
        assert {
            row.category_name: (row.low_margin_flag, row.excess_inventory_flag)
            for row in rows
        } == {
            "two percent of sales": (True, False),
            "over five points below": (True, False),
            "a quarter in excess": (False, True),
            "two percent of stock": (False, True),
        }


def test_categories_with_same_code_are_merged(spark, export, tmp_path):
    for name, net, on_hand in [
        ("Valves", 100, 0),
        ("Taps", 10, 5),
        ("Fittings", None, 7),
        ("Anchors", None, None),
    ]:
        export.master("product_category", name, master_code="K")
        export.product(name, product_category_id=name)
        if net:
            export.sale(net=net, product_id=name)
        if on_hand:
            export.add("inventory_balance", product_id=name, on_hand_quantity=on_hand)
    views = ["executive_category", "executive_attention", "inventory_by_category"]
    results = collect_query_results(
        spark, export.write(tmp_path), [*views, "sales_margin_drivers"]
    )
    for view in views:
        assert [(*row[:2], row.inventory_value) for row in results[view]] == [
            ("K", "Fittings", 12)
        ]
    ranked = [
        (*row[1:5], row.net_sales_rank)
        for row in results["sales_margin_drivers"]
        if row.entity_type == "category"
    ]
    assert ranked == [("K", "Taps", "Taps", 110, 1)]
