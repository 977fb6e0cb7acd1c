"""Test the output and rerun behavior of the posting jobs."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from tallyhouse.posting.balances import (
    post_inventory_balance,
    stockout_adjustment_candidate,
)
from tallyhouse.posting.credit_memos import post_credit_memos
from tallyhouse.posting.invoices import post_invoices
from tallyhouse.posting.rescale import (
    RevenueTarget,
    rescale_sales,
    compute_scale_factor,
)
from tests.exports import TODAY
from tests.support import assert_same_rows


def test_invoice_lines_reconcile_exactly_with_header_totals(export, erp_of, store):
    line = export.order(
        shipped_quantity="2.5",
        invoiced_quantity=1,
        unit_price="0.67",
        line_discount_pct=50,
    )
    order_id = line["sales_order_id"]
    export.add(
        "sales_order_line",
        sales_order_id=order_id,
        line_no=20000,
        shipped_quantity=1,
        unit_price=2,
    )
    export.order(shipped_quantity=1, invoiced_quantity=1, unit_price=99)
    posted = post_invoices(erp_of(export), store)

    amounts_df = posted["invoice_line"].select(
        "invoice_seq", "gross_line_amount", "discount_amount", "net_line_amount"
    )
    assert_same_rows(
        amounts_df.collect(),
        [(1, Decimal("1.01"), Decimal("0.51"), Decimal("0.50")), (1, 2, 0, 2)],
    )
    totals_df = posted["invoice_header"].select(
        "invoice_seq", "total_net_amount", "total_tax_amount"
    )
    assert totals_df.collect() == [(1, Decimal("2.50"), Decimal("0.48"))]


def test_only_valid_returns_are_credited_with_prorated_discount(export, erp_of, store):
    invoice = export.sale(net=29, discount=1, quantity=3, unit_price=10)
    requests = [
        ("granted", invoice, 2),
        ("too many", invoice, 4),
        ("none", invoice, 0),
        ("lost", "?", 1),
    ]
    for request_key, invoice_no, quantity in requests:
        export.record(
            "return_request",
            f"{request_key},{invoice_no},10000,2024-08-01,{quantity},BROKEN,scrap",
        )
    posted = post_credit_memos(erp_of(export), store)

    assert posted["credit_memo_header"].collect() == [
        ("granted", "C1", TODAY, "BROKEN", Decimal("19.33"))
    ]
    lines_df = posted["credit_memo_line"].select(
        "line_no", "discount_amount", "net_credit_amount"
    )
    assert lines_df.collect() == [(10000, Decimal("0.67"), Decimal("19.33"))]


@pytest.fixture
def unposted(export):
    """Return an export with an unposted receipt, sale, scrapped return and transfer. Its last ledger entry is 41."""
    export.product("P2", cost="1.005")
    ledger_entry_id = export.add("inventory_ledger_entry", entry_no=41)[
        "inventory_ledger_entry_id"
    ]
    export.add(
        "value_entry", value_entry_no=7, inventory_ledger_entry_id=ledger_entry_id
    )
    export.credit(
        export.sale(net=30, quantity=3, product_id="P2"),
        product_id="P2",
        disposition="scrap",
    )
    export.record("purchase_receipt_header", "R1,GRN-1,V1,W1,2024-06-01,D-1")
    export.record("purchase_receipt_line", "RL1,R1,10000,P2,10,0.9")
    export.record("warehouse_transfer_header", "T1,TR-1,W1,W2,2024-06-02,posted")
    export.record("warehouse_transfer_line", "TL1,T1,10000,P2,1")
    return export


def test_new_snapshot_overwrites_previous_and_includes_positions_without_activity(
    export, erp_of, store
):
    post_inventory_balance(erp_of(export), store)
    export.master("warehouse", "W2")
    export.add("inventory_ledger_entry", quantity=5)
    export.order(outstanding_quantity=7)
    snapshot_df = post_inventory_balance(erp_of(export), store)["inventory_balance"]
    assert_same_rows(
        snapshot_df.collect(),
        [
            ("IB-P1-W1", "P1", "W1", TODAY, 5, 7, -2),
            ("IB-P1-W2", "P1", "W2", TODAY, 0, 0, 0),
        ],
    )


def test_stockout_adjustment_leaves_most_reserved_position_one_unit_short(
    export, erp_of
):
    for product, on_hand in [("plenty", 20), ("scarce", 9)]:
        export.add("inventory_ledger_entry", product_id=product, quantity=on_hand)
        export.order(product_id=product, outstanding_quantity=6)
    assert stockout_adjustment_candidate(erp_of(export)).collect() == [
        ("scarce", "W1", 9, 6, 3, -4, True)
    ]


@pytest.mark.parametrize(
    ("annual_revenue", "factor", "price"),
    [
        (4, Fraction(1, 30), "0.01"),
        (40, Fraction(1, 3), "0.05"),
        (148_140, Fraction("1234.5"), "185.18"),
    ],
)
def test_rescaled_prices_round_half_up_for_any_factor(
    export, erp_of, store, annual_revenue, factor, price
):
    export.order(unit_price="0.15")
    export.sale(net=10)
    erp = erp_of(export)
    target = RevenueTarget(annual_revenue, orders=1)
    assert compute_scale_factor(erp, target) == factor
    assert rescale_sales(erp, store, target)[
        "sales_order_line"
    ].first().unit_price == Decimal(price)


def test_rescaling_requires_orders_and_positive_sales(export, erp_of, store):
    invoice = export.sale(net=10)
    with pytest.raises(ValueError, match="orders"):
        rescale_sales(erp_of(export), store)
    export.order()
    export.credit(invoice, net=10)
    with pytest.raises(ValueError, match="positive"):
        rescale_sales(erp_of(export), store)
    assert store.current().number == 0
