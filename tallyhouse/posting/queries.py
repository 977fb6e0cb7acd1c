"""Trial runs of the posting jobs on a directory of Parquet exports.

Each job writes to a new scratch store in the shared directory and returns the stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import total
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.posting import balances, credit_memos, invoices, rescale
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import TableStore


def post_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Post invoices and return the new lines joined to their header totals."""
    posted = invoices.post_invoices(
        ErpDataset.from_parquet(spark, folder), TableStore.scratch(spark, "invoices")
    )
    return lookup_join(
        posted["invoice_line"], posted["invoice_header"], ["invoice_seq"]
    ).selectExpr(
        "invoice_seq",
        "source_order_no",
        "line_no",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "gross_line_amount",
        "discount_amount",
        "net_line_amount",
        "total_net_amount",
        "total_tax_amount",
    )


def post_credit_memos(spark: SparkSession, folder: str) -> DataFrame:
    """Post and return the new single-line credit memos."""
    posted = credit_memos.post_credit_memos(
        ErpDataset.from_parquet(spark, folder), TableStore.scratch(spark, "memos")
    )
    return (
        posted["credit_memo_line"]
        .join(posted["credit_memo_header"], ["return_request_id"])
        .selectExpr(
            "return_request_id",
            "original_invoice_no",
            "original_invoice_line_no",
            "customer_id",
            "posting_date",
            "product_id",
            "warehouse_id",
            "return_quantity",
            "unit_price",
            "discount_amount",
            "net_credit_amount",
            "reason_code",
            "disposition",
        )
    )


def post_inventory_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Post and return the closing inventory snapshot computed from the ledger."""
    store = TableStore.scratch(spark, "balance")
    return balances.post_inventory_balance(
        ErpDataset.from_parquet(spark, folder), store
    )["inventory_balance"]


def stockout_adjustment_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most reserved position and the write-off that would cause a stockout, without posting it."""
    return balances.stockout_adjustment_candidate(
        ErpDataset.from_parquet(spark, folder)
    )


def rescale_sales_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rescaled totals of every invoice and credit memo, with the scale factor applied."""
    scaled = rescale.rescale_sales(
        ErpDataset.from_parquet(spark, folder), TableStore.scratch(spark, "rescaled")
    )
    documents = [
        scaled[f"sales_{doc_type}_header"].selectExpr(
            f"'{doc_type}' AS document_type", f"sales_{doc_type}_id AS document_id", "*"
        )
        for doc_type in ("invoice", "credit_memo")
    ]
    return union_all(documents).selectExpr(
        "document_type",
        "document_id",
        *(
            f"{total(name)} AS {name}"
            for name in (
                "total_net_amount",
                "total_discount_amount",
                "total_tax_amount",
            )
        ),
        f"double('{scaled.notes['factor']!r}') AS factor",
    )
