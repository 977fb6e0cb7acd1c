"""Staging views that reshape the source tables without validating foreign keys against master data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import cast_amount
from tallyhouse.operators.relational import lookup_join, summarize
from tallyhouse.sources.dataset import ErpDataset

IS_CREDIT = "document_type = 'credit_memo'"
# Foreign key from a return to its original invoice line.
ORIGINAL_LINE_KEY = ("original_invoice_no", "original_invoice_line_no")


def customers(erp: ErpDataset) -> DataFrame:
    """Return the customer table unchanged."""
    return erp.table("erp_customer")


def categories(erp: ErpDataset) -> DataFrame:
    """Return the ID, code and name of every product category."""
    return erp.master("product_category").selectExpr(
        "master_id AS product_category_id",
        "master_code AS category_code",
        "master_name AS category_name",
    )


def products(erp: ErpDataset) -> DataFrame:
    """Return products with their category code and name, dropping those without a matching category."""
    # The IDs are already unique. Deduplicating makes Spark estimate the join size as the sum of its inputs rather
    # than their product, so the planner recognizes a small product table before shuffling a fact to join with it.
    unique_categories = categories(erp).dropDuplicates(["product_category_id"])
    return lookup_join(
        erp.table("erp_product"), unique_categories, ["product_category_id"]
    ).selectExpr(
        "product_id",
        "product_no",
        "product_name",
        "product_category_id",
        "category_code",
        "category_name",
        "base_unit_of_measure",
        "standard_sales_price",
        "standard_unit_cost",
        "preferred_supplier_id",
        "replenishment_lead_time_days",
        "discontinued_flag",
        "created_date",
    )


def sales_order_lines(erp: ErpDataset) -> DataFrame:
    """Return order lines with the customer, salesperson, dates and status from the order header."""
    return lookup_join(
        erp.table("sales_order_line"),
        erp.table("sales_order_header"),
        ["sales_order_id"],
    ).selectExpr(
        "sales_order_id",
        "order_no",
        "customer_id",
        "salesperson_id",
        "order_date",
        "requested_delivery_date",
        "status AS order_status",
        "sales_order_line_id",
        "line_no",
        "product_id",
        "warehouse_id",
        "ordered_quantity",
        "shipped_quantity",
        "invoiced_quantity",
        "outstanding_quantity",
        "unit_price",
        "line_discount_pct",
        "line_discount_amount",
        "net_line_amount",
        "promised_delivery_date",
        "line_status",
    )


def sales_documents(erp: ErpDataset) -> DataFrame:
    """Return the document type, ID, number and posting date, with one row per invoice or credit memo line."""
    invoices = erp.table("sales_invoice_header").selectExpr(
        "'invoice' AS document_type",
        "sales_invoice_id AS document_id",
        "invoice_no AS document_no",
        "posting_date",
    )
    credit_memos = erp.table("sales_credit_memo_line").selectExpr(
        "'credit_memo'", "sales_credit_memo_id", "credit_memo_no", "posting_date"
    )
    return invoices.union(credit_memos)


def sales_document_lines(erp: ErpDataset, with_origin: bool = True) -> DataFrame:
    """Union invoice and credit memo lines, with credit quantities and amounts negated.

    ``with_origin`` adds a reference to the originating document line: the order line for an
    invoice, or the invoice line for a credit memo.
    """
    return invoice_lines(erp, with_origin).unionByName(credit_lines(erp, with_origin))


def invoice_lines(
    erp: ErpDataset, with_origin: bool = True, keep_orphans: bool = False
) -> DataFrame:
    """Return invoice lines in the sales document schema; ``keep_orphans`` retains lines without a header."""
    origin_columns = ["source_order_no", "source_order_line_no"] if with_origin else []
    signed_aliases = {
        "quantity": "quantity_signed",
        "gross_line_amount": "gross_sales_signed",
        "discount_amount": "discount_signed",
        "net_line_amount": "net_sales_signed",
    }
    key_columns = ["sales_invoice_id", "line_no", "product_id", "warehouse_id"]
    lines = erp.rows(
        "sales_invoice_line", *key_columns, *signed_aliases, *origin_columns
    )
    headers = erp.table("sales_invoice_header").drop("source_order_no")
    return lookup_join(
        lines, headers, ["sales_invoice_id"], "left" if keep_orphans else "inner"
    ).selectExpr(
        "'invoice' AS document_type",
        "sales_invoice_line_id AS line_id",
        "sales_invoice_id AS document_id",
        "invoice_no AS document_no",
        "posting_date",
        "customer_id",
        "salesperson_id",
        "line_no",
        "product_id",
        "warehouse_id",
        *(f"{column} AS {alias}" for column, alias in signed_aliases.items()),
        *origin_columns,
    )


def credit_lines(erp: ErpDataset, with_origin: bool = True) -> DataFrame:
    """Return credit memo lines in the sales document schema, attributed to the original invoice's salesperson."""
    join_keys = ["original_invoice_no"]
    headers = erp.table("sales_invoice_header").withColumnRenamed(
        "invoice_no", *join_keys
    )
    credited_invoices = lookup_join(
        headers,
        erp.table("sales_credit_memo_line").select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    # If an invoice number is duplicated, use the lowest invoice ID so the join cannot fan out credit lines.
    salesperson_lookup = summarize(
        credited_invoices,
        join_keys,
        salesperson_id="min_by(salesperson_id, sales_invoice_id)",
    )
    origin_columns = [
        "original_invoice_no AS source_order_no",
        "original_invoice_line_no AS source_order_line_no",
    ]
    return lookup_join(
        erp.rows("sales_credit_memo_line"), salesperson_lookup, join_keys, "left"
    ).selectExpr(
        "'credit_memo' AS document_type",
        "sales_credit_memo_line_id AS line_id",
        "sales_credit_memo_id AS document_id",
        "credit_memo_no AS document_no",
        "posting_date",
        "customer_id",
        "salesperson_id",
        "line_no",
        "product_id",
        "warehouse_id",
        "-return_quantity AS quantity_signed",
        f"{cast_amount('-(net_credit_amount + discount_amount)')} AS gross_sales_signed",
        "-discount_amount AS discount_signed",
        "-net_credit_amount AS net_sales_signed",
        *(origin_columns if with_origin else []),
    )


def get_referenced_invoice_lines(
    erp: ErpDataset, returns: DataFrame, *columns: str
) -> DataFrame:
    """Return the ID, customer and ``columns`` of invoice lines that ``returns`` references by ``ORIGINAL_LINE_KEY``.

    The few referenced invoices are resolved first, so the large line table is joined only once.
    """
    headers = erp.table("sales_invoice_header").selectExpr(
        "sales_invoice_id", "invoice_no AS original_invoice_no", "customer_id"
    )
    referenced_invoices = lookup_join(
        returns.selectExpr(*ORIGINAL_LINE_KEY).distinct(),
        headers,
        ["original_invoice_no"],
    )
    referenced_lines = referenced_invoices.selectExpr(
        "*", "original_invoice_line_no AS line_no"
    )
    join_keys = ["sales_invoice_id", "line_no"]
    return lookup_join(
        erp.rows("sales_invoice_line", *join_keys, *columns),
        referenced_lines,
        join_keys,
    )


def inventory_movements(erp: ErpDataset) -> DataFrame:
    """Return ledger entries with signed quantities: positive for inbound stock, negative for outbound."""
    return erp.rows_by_key("inventory_ledger_entry").withColumnRenamed(
        "quantity", "quantity_signed"
    )


def value_movements(erp: ErpDataset) -> DataFrame:
    """Return value entries with the product and warehouse from their ledger entry."""
    ledger_entries = erp.rows("inventory_ledger_entry", "product_id", "warehouse_id")
    return lookup_join(
        erp.rows("value_entry"), ledger_entries, ["inventory_ledger_entry_id"]
    ).selectExpr(
        "value_entry_id",
        "value_entry_no",
        "inventory_ledger_entry_id",
        "product_id",
        "warehouse_id",
        "posting_date",
        "entry_type",
        "cost_amount_actual",
        "sales_amount_actual",
        "discount_amount",
        "document_type",
        "document_no",
        "document_line_no",
    )


def inventory_balances(erp: ErpDataset) -> DataFrame:
    """Return the inventory snapshot unchanged."""
    return erp.table("inventory_balance")


def purchase_receipt_lines(erp: ErpDataset) -> DataFrame:
    """Return ingested receipt lines with the supplier, warehouse and date from the receipt header."""
    lines = erp.loaded("purchase_receipt_line")
    headers = erp.loaded("purchase_receipt_header")
    return lookup_join(lines, headers, ["purchase_receipt_id"]).selectExpr(
        "purchase_receipt_id",
        "receipt_no",
        "supplier_id",
        "warehouse_id",
        "posting_date",
        "purchase_receipt_line_id",
        "line_no",
        "product_id",
        "quantity",
        "unit_cost",
    )


def warehouse_transfer_lines(erp: ErpDataset) -> DataFrame:
    """Return ingested transfer lines with the source and destination warehouses and date from the header."""
    lines = erp.loaded("warehouse_transfer_line")
    headers = erp.loaded("warehouse_transfer_header")
    return lookup_join(lines, headers, ["transfer_id"]).selectExpr(
        "transfer_id",
        "transfer_no",
        "from_warehouse_id",
        "to_warehouse_id",
        "posting_date",
        "transfer_line_id",
        "line_no",
        "product_id",
        "quantity",
    )


TYPED_TABLE_VIEWS = {
    "stg_customer": customers,
    "stg_product": products,
    "stg_sales_order_line": sales_order_lines,
    "stg_sales_document_line": sales_document_lines,
    "stg_inventory_movement": inventory_movements,
    "stg_value_movement": value_movements,
    "stg_inventory_balance": inventory_balances,
}
RECORD_VIEWS = {
    "stg_purchase_receipt_line": purchase_receipt_lines,
    "stg_warehouse_transfer_line": warehouse_transfer_lines,
}


def create_staging_views(erp: ErpDataset) -> None:
    """Register the staging temp views, including receipts and transfers only if the dataset has export records."""
    for name, build_view in (
        TYPED_TABLE_VIEWS | (RECORD_VIEWS if erp.has("export_record") else {})
    ).items():
        build_view(erp).createOrReplaceTempView(name)
