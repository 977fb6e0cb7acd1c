"""Generate credit memos from return requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import cast_amount, round_to_cents, rounded_quotient
from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import first_by, lookup_join
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import StoreVersion, TableStore
from tallyhouse.staging.views import ORIGINAL_LINE_KEY, get_referenced_invoice_lines

FIRST_LINE_NO = 10_000


def price_valid_returns(erp: ErpDataset) -> DataFrame:
    """Price valid return requests from their original invoice line, prorating the discount.

    A request is valid if its quantity is positive and does not exceed the invoiced quantity. Each request is
    validated independently. Posting dates are capped at the latest invoice date, the end of the open period.
    """
    requests = pin(erp.loaded("return_request"))
    invoice_columns = [
        "product_id",
        "warehouse_id",
        "quantity",
        "unit_price",
        "gross_line_amount",
        "discount_amount",
    ]
    original_lines = first_by(
        get_referenced_invoice_lines(erp, requests, *invoice_columns),
        ORIGINAL_LINE_KEY,
        ["sales_invoice_line_id"],
    )
    valid_returns = lookup_join(requests, original_lines, ORIGINAL_LINE_KEY).where(
        "return_quantity > 0 AND return_quantity <= quantity"
    )

    gross = f"CAST({round_to_cents('return_quantity * unit_price')} AS decimal(16,2))"
    prorated_discount = rounded_quotient(
        f"{gross} * discount_amount", "gross_line_amount", 2
    )
    discount = cast_amount(f"IF(gross_line_amount > 0, {prorated_discount}, 0)")
    net = cast_amount(f"{gross} - {discount}")
    max_posting_date = (
        erp.table("sales_invoice_header").selectExpr("max(posting_date)").scalar()
    )
    return valid_returns.withColumn("books_end", max_posting_date).selectExpr(
        "return_request_id",
        *ORIGINAL_LINE_KEY,
        "customer_id",
        "least(return_date, books_end) AS posting_date",
        "product_id",
        "warehouse_id",
        "return_quantity",
        "unit_price",
        f"{discount} AS discount_amount",
        f"{net} AS net_credit_amount",
        "reason_code",
        "disposition",
    )


def post_credit_memos(erp: ErpDataset, store: TableStore) -> StoreVersion:
    """Publish ``credit_memo_header`` and ``credit_memo_line`` with a single-line memo per valid return request."""
    credits = pin(price_valid_returns(erp))
    headers = credits.selectExpr(
        "return_request_id",
        "customer_id",
        "posting_date",
        "reason_code",
        "net_credit_amount AS total_net_amount",
    )
    lines = credits.selectExpr(
        "return_request_id",
        f"{FIRST_LINE_NO} AS line_no",
        "* EXCEPT (return_request_id, customer_id, posting_date, reason_code)",
    )
    return store.publish({"credit_memo_header": headers, "credit_memo_line": lines})
