"""Generate invoices for goods that have been shipped but not billed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.money import cast_amount, round_to_cents
from tallyhouse.operators.execution import pin
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import with_columns, lookup_join, summarize
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import StoreVersion, TableStore
from tallyhouse.staging.views import sales_order_lines

TAX_RATE = Decimal("0.19")

_ORDER_COLUMNS = (
    "sales_order_id",
    "source_order_no",
    "order_date",
    "customer_id",
    "salesperson_id",
)
_LINE_COLUMNS = (
    "line_no",
    "sales_order_line_id",
    "product_id",
    "warehouse_id",
    "quantity",
    "unit_price",
    "gross_line_amount",
    "discount_amount",
    "net_line_amount",
)


def compute_tax(net_amount: str, tax_rate: Decimal = TAX_RATE) -> str:
    """Return a SQL expression for the tax on a document's net total, rounded to cents."""
    return round_to_cents(f"{net_amount} * {tax_rate:f}")


def get_unbilled_lines(erp: ErpDataset) -> DataFrame:
    """Return the shipped but unbilled quantity of each order line, with its amounts.

    The discount is calculated from the rounded gross amount, so each line reconciles to the cent.
    """
    lines = sales_order_lines(erp).where("shipped_quantity > invoiced_quantity")
    lines = with_columns(
        lines,
        source_order_no="order_no",
        quantity=cast_amount("shipped_quantity - invoiced_quantity"),
    )
    lines = with_columns(
        lines, gross_line_amount=round_to_cents("quantity * unit_price")
    )
    lines = with_columns(
        lines,
        discount_amount=round_to_cents("gross_line_amount * line_discount_pct * 0.01"),
    )
    lines = with_columns(
        lines, net_line_amount=cast_amount("gross_line_amount - discount_amount")
    )
    return lines.selectExpr(*_ORDER_COLUMNS, *_LINE_COLUMNS)


def post_invoices(
    erp: ErpDataset, store: TableStore, tax_rate: Decimal = TAX_RATE
) -> StoreVersion:
    """Publish ``invoice_header`` and ``invoice_line`` with one invoice per order that has unbilled goods.

    ``invoice_seq`` is assigned by order date, then order number and order ID.
    """
    lines = pin(get_unbilled_lines(erp))
    net_amount = "sum(net_line_amount)"
    totals = summarize(
        lines,
        _ORDER_COLUMNS,
        total_net_amount=cast_amount(net_amount),
        total_tax_amount=compute_tax(net_amount, tax_rate),
    )
    headers = number_rows(
        totals, "invoice_seq", ["order_date", "source_order_no", "sales_order_id"]
    )
    invoice_lines = lookup_join(
        lines, headers.selectExpr("sales_order_id", "invoice_seq"), ["sales_order_id"]
    )
    return store.publish(
        {
            "invoice_header": headers,
            "invoice_line": invoice_lines.selectExpr("invoice_seq", *_LINE_COLUMNS),
        }
    )
