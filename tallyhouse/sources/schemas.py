"""Explicit schemas for every entity in an ERP export. Schemas are never inferred from files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property


class MissingEntityError(KeyError):
    """Raised when an export or store is missing required tables."""

    def __init__(self, names: list[str], place: str = "The dataset") -> None:
        super().__init__(f"{place} lacks required entities: {', '.join(names)}")
        self.names = names

    def __str__(self) -> str:
        return self.args[0]


@dataclass(frozen=True)
class Entity:
    """An entity's schema, defined as DDL. The first column is the primary key.

    ``optional`` lists the fields that may be empty in a source record. ``resent`` marks feeds
    that can deliver exact duplicate rows.
    """

    ddl: str
    business_key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    resent: bool = False

    @cached_property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their SQL types, in schema order."""
        tokens = [token.rstrip(",") for token in self.ddl.split()]
        return dict(zip(tokens[::2], tokens[1::2], strict=True))

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def position(self, column: str) -> int:
        """Return the zero-based index of a column."""
        return list(self.columns).index(column)

    def columns_of_type(self, target_type: str) -> list[str]:
        """Return the columns of the given type; a bare ``decimal`` matches any precision and scale."""
        return [
            name
            for name, dtype in self.columns.items()
            if target_type in (dtype, dtype.partition("(")[0])
        ]


# Tables delivered with typed columns, in dependency order (parents before children).
TYPED_TABLES = {
    "master_record": Entity(
        """master_id string, entity string, master_code string, master_name string, region_code string,
        parent_id string, active_flag boolean""",
        business_key=("entity", "master_code"),
    ),
    "erp_customer": Entity(
        """customer_id string, customer_no string, customer_name string, customer_group string, country_code string,
        postal_region string, salesperson_id string, payment_terms_code string, blocked_flag boolean,
        created_date date""",
        business_key=("customer_no",),
        optional=("customer_group", "postal_region", "salesperson_id"),
    ),
    "erp_product": Entity(
        """product_id string, product_no string, product_name string, product_category_id string,
        base_unit_of_measure string, standard_sales_price decimal(18,4), standard_unit_cost decimal(18,4),
        preferred_supplier_id string, replenishment_lead_time_days int, discontinued_flag boolean,
        created_date date""",
        business_key=("product_no",),
    ),
    "sales_order_header": Entity(
        """sales_order_id string, order_no string, customer_id string, order_date date, requested_delivery_date date,
        salesperson_id string, currency_code string, status string, document_discount_amount decimal(18,4),
        created_at timestamp_ntz""",
        business_key=("order_no",),
    ),
    "sales_order_line": Entity(
        """sales_order_line_id string, sales_order_id string, line_no int, product_id string, warehouse_id string,
        ordered_quantity decimal(18,4), shipped_quantity decimal(18,4), invoiced_quantity decimal(18,4),
        outstanding_quantity decimal(18,4), unit_price decimal(18,4), line_discount_pct decimal(9,4),
        line_discount_amount decimal(18,4), net_line_amount decimal(18,4), promised_delivery_date date,
        line_status string""",
        business_key=("sales_order_id", "line_no"),
        optional=("product_id", "warehouse_id"),
    ),
    "sales_invoice_header": Entity(
        """sales_invoice_id string, invoice_no string, customer_id string, invoice_date date, posting_date date,
        salesperson_id string, currency_code string, source_order_no string, document_discount_amount decimal(18,4),
        total_net_amount decimal(18,4), total_tax_amount decimal(18,4)""",
        business_key=("invoice_no",),
    ),
    "sales_invoice_line": Entity(
        """sales_invoice_line_id string, sales_invoice_id string, line_no int, source_order_no string,
        source_order_line_no int, product_id string, warehouse_id string, quantity decimal(18,4),
        unit_price decimal(18,4), gross_line_amount decimal(18,4), discount_amount decimal(18,4),
        net_line_amount decimal(18,4)""",
        business_key=("sales_invoice_id", "line_no"),
        resent=True,
    ),
    "sales_credit_memo_line": Entity(
        """sales_credit_memo_line_id string, sales_credit_memo_id string, credit_memo_no string, customer_id string,
        posting_date date, reason_code string, total_net_amount decimal(18,4), line_no int,
        original_invoice_no string, original_invoice_line_no int, product_id string, warehouse_id string,
        return_quantity decimal(18,4), unit_price decimal(18,4), discount_amount decimal(18,4),
        net_credit_amount decimal(18,4), disposition string""",
        business_key=("sales_credit_memo_id", "line_no"),
        resent=True,
    ),
    "inventory_ledger_entry": Entity(
        """inventory_ledger_entry_id string, entry_no bigint, product_id string, warehouse_id string,
        posting_date date, entry_type string, quantity decimal(18,4), remaining_quantity decimal(18,4),
        document_type string, document_no string, document_line_no int, source_entity_type string,
        source_entity_id string, transfer_pair_id string""",
        business_key=("entry_no",),
        resent=True,
    ),
    "value_entry": Entity(
        """value_entry_id string, value_entry_no bigint, inventory_ledger_entry_id string, posting_date date,
        entry_type string, cost_amount_actual decimal(18,4), sales_amount_actual decimal(18,4),
        discount_amount decimal(18,4), document_type string, document_no string, document_line_no int""",
        business_key=("value_entry_no",),
        resent=True,
    ),
    "inventory_balance": Entity(
        """inventory_balance_id string, product_id string, warehouse_id string, snapshot_date date,
        on_hand_quantity decimal(18,4), reserved_quantity decimal(18,4), available_quantity decimal(18,4)""",
        business_key=("product_id", "warehouse_id"),
    ),
}

SOURCE_TABLES = {
    **TYPED_TABLES,
    "export_record": Entity(
        "record_id bigint, entity string, exported_at timestamp_ntz, record_text string",
        resent=True,
    ),
}

# Entities that arrive as CSV text in export_record.
RECORD_ENTITIES = {
    "supplier": Entity(
        """supplier_id string, supplier_no string, supplier_name string, country_code string,
        default_lead_time_days int, active_flag boolean""",
        business_key=("supplier_no",),
    ),
    "purchase_receipt_header": Entity(
        """purchase_receipt_id string, receipt_no string, supplier_id string, warehouse_id string, posting_date date,
        supplier_document_no string""",
        business_key=("receipt_no",),
    ),
    "purchase_receipt_line": Entity(
        """purchase_receipt_line_id string, purchase_receipt_id string, line_no int, product_id string,
        quantity decimal(18,4), unit_cost decimal(18,4)""",
        business_key=("purchase_receipt_id", "line_no"),
    ),
    "warehouse_transfer_header": Entity(
        """transfer_id string, transfer_no string, from_warehouse_id string, to_warehouse_id string,
        posting_date date, status string""",
        business_key=("transfer_no",),
    ),
    "warehouse_transfer_line": Entity(
        "transfer_line_id string, transfer_id string, line_no int, product_id string, quantity decimal(18,4)",
        business_key=("transfer_id", "line_no"),
    ),
    "return_request": Entity(
        """return_request_id string, original_invoice_no string, original_invoice_line_no int, return_date date,
        return_quantity decimal(18,4), reason_code string, disposition string"""
    ),
    "customer": TYPED_TABLES["erp_customer"],
    "sales_order_line": TYPED_TABLES["sales_order_line"],
}

# Record entities that are standalone tables, as opposed to requests or updates to a typed table.
PURCHASING_AND_TRANSFERS = (
    "supplier",
    "purchase_receipt_header",
    "purchase_receipt_line",
    "warehouse_transfer_header",
    "warehouse_transfer_line",
)
