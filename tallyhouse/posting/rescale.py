"""Create a copy of the sales documents with prices scaled to a revenue target."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_UP, Context, Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.functions.money import cast_amount, round_to_cents
from tallyhouse.operators.relational import (
    with_columns,
    lookup_join,
    summarize,
    union_all,
)
from tallyhouse.posting.invoices import compute_tax
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.schemas import TYPED_TABLES
from tallyhouse.sources.store import StoreVersion, TableStore

_MONEY_COLUMNS = {
    "erp_product": ("standard_sales_price", "standard_unit_cost"),
    "sales_order_line": ("unit_price", "line_discount_amount", "net_line_amount"),
    "sales_invoice_line": (
        "unit_price",
        "gross_line_amount",
        "discount_amount",
        "net_line_amount",
    ),
    "sales_credit_memo_line": ("unit_price", "discount_amount", "net_credit_amount"),
}
_DAYS_PER_YEAR = Fraction("365.25")
# 19 digits is the maximum precision that can be multiplied by an amount exactly. Rounding the last digit up
# ensures that a result of exactly half a cent still rounds away from zero.
_FACTOR_CONTEXT = Context(prec=19, rounding=ROUND_UP)


@dataclass(frozen=True)
class RevenueTarget:
    """Target annual net sales for a dataset with ``orders`` orders, prorated for other order counts."""

    annual_revenue: int = 5_000_000
    orders: int = 80_000


def compute_scale_factor(
    erp: ErpDataset, target: RevenueTarget = RevenueTarget()
) -> Fraction:
    """Compute the exact factor that scales net sales to the target over the order date range."""
    inputs = [
        erp.table("sales_order_header").selectExpr("order_date"),
        erp.rows("sales_invoice_line", "net_line_amount AS net").selectExpr("net"),
        erp.rows("sales_credit_memo_line", "-net_credit_amount AS net").selectExpr(
            "net"
        ),
    ]
    order_count, days, net_sales = summarize(
        union_all(inputs),
        orders="count(order_date)",
        days="datediff(max(order_date), min(order_date))",
        net_sales="sum(net)",
    ).first()
    if not order_count or net_sales is None or net_sales <= 0:
        raise ValueError(
            "Sales can be rescaled only if there are orders and net sales are positive"
        )
    years = max(days / _DAYS_PER_YEAR, Fraction(1, 12))
    return (
        target.annual_revenue
        * years
        * Fraction(order_count, target.orders)
        / Fraction(net_sales)
    )


def rescale_sales(
    erp: ErpDataset, store: TableStore, target: RevenueTarget = RevenueTarget()
) -> StoreVersion:
    """Publish products and document lines with scaled monetary columns, and headers with recomputed totals.

    Quantities and discount percentages are unchanged. The ``factor`` is stored in the version's ``notes``.
    """
    factor = compute_scale_factor(erp, target)
    scaled = {
        name: with_columns(
            erp.rows(name),
            **{column: _scale_amount(column, factor) for column in columns},
        )
        for name, columns in _MONEY_COLUMNS.items()
    }
    credit_lines = scaled.pop("sales_credit_memo_line").drop("total_net_amount")
    draft = store.draft()
    draft.replace_all(
        {**scaled, "sales_credit_memo_header": _recompute_memo_headers(credit_lines)}
    )

    memo_totals = draft["sales_credit_memo_header"].selectExpr(
        "sales_credit_memo_id", "total_net_amount"
    )
    credit_lines = lookup_join(credit_lines, memo_totals, ["sales_credit_memo_id"])
    draft.replace_all(
        {
            "sales_credit_memo_line": credit_lines.selectExpr(
                *TYPED_TABLES["sales_credit_memo_line"].columns
            ),
            "sales_invoice_header": _recompute_invoice_headers(
                erp.table("sales_invoice_header"), draft["sales_invoice_line"]
            ),
        }
    )
    return draft.publish(factor=float(factor))


def _scale_amount(column: str, factor: Fraction) -> str:
    """Build SQL to scale and round to cents, applying mantissa and exponent separately to avoid precision loss."""
    decimal_factor = _FACTOR_CONTEXT.divide(
        Decimal(factor.numerator), Decimal(factor.denominator)
    )
    exponent = decimal_factor.adjusted()
    rounded = f"CAST(round({column} * {decimal_factor.scaleb(-exponent):f}BD, {2 + exponent}) AS decimal(24, {max(2 + exponent, 0)}))"
    return round_to_cents(f"{rounded} * {Decimal(1).scaleb(exponent):f}BD")


def _recompute_invoice_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    totals = summarize(
        lines,
        ["sales_invoice_id"],
        net="sum(net_line_amount)",
        discount="sum(discount_amount)",
    )
    return with_columns(
        headers.join(totals, ["sales_invoice_id"], "left"),
        total_net_amount=cast_amount("net"),
        total_tax_amount=compute_tax("net"),
        total_discount_amount=cast_amount("discount"),
    ).drop("net", "discount")


def _recompute_memo_headers(lines: DataFrame) -> DataFrame:
    headers = summarize(
        lines,
        ["sales_credit_memo_id"],
        memo="min_by(struct(credit_memo_no, customer_id, posting_date, reason_code), sales_credit_memo_line_id)",
        total_net_amount=cast_amount("sum(net_credit_amount)"),
        total_discount_amount=cast_amount("sum(discount_amount)"),
    )
    return headers.selectExpr(
        "sales_credit_memo_id", "memo.*", "total_net_amount", "total_discount_amount"
    )
