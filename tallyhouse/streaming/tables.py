"""Live table definitions. None uses a watermark: late rows update their original period and are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import year_month
from tallyhouse.functions.money import ratio, sum_or_zero
from tallyhouse.operators.relational import summarize, union_all, without_copies
from tallyhouse.streaming.live_table import StreamContext, LiveTable, LookupJoin

_LEDGER = "inventory_ledger_entry"
_LEDGER_ID = "inventory_ledger_entry_id"
_MOVEMENT_COLUMNS = ("product_id", "warehouse_id", "entry_type", "quantity")
_AMOUNT_COLUMNS = ("cost_amount_actual", "sales_amount_actual")
_TRANSFER_STATUS = """CASE
    WHEN open_quantity = 0 THEN 'balanced'
    WHEN received_quantity = 0 THEN 'in_transit'
    WHEN sent_quantity = 0 THEN 'not_sent'
    WHEN open_quantity > 0 THEN 'short'
    ELSE 'over'
END"""


def _build_sum_exprs(*columns: str) -> dict[str, str]:
    return {name: sum_or_zero(name) for name in columns}


def _stream_ledger_entries(context: StreamContext) -> DataFrame:
    return context.stream(
        _LEDGER, "product_id", "warehouse_id", "quantity", "posting_date", "entry_no"
    )


def _stream_transfer_legs(context: StreamContext) -> DataFrame:
    columns = ["transfer_pair_id", "product_id", "quantity", "posting_date"]
    return context.stream(_LEDGER, *columns, where="transfer_pair_id IS NOT NULL")


def _stream_sales_lines(context: StreamContext) -> DataFrame:
    invoice_lines = context.stream(
        "sales_invoice_line",
        "sales_invoice_id",
        "warehouse_id",
        "net_line_amount",
        "discount_amount",
        "quantity",
    )
    credit_lines = context.stream(
        "sales_credit_memo_line",
        "posting_date AS credit_date",
        "warehouse_id",
        "net_credit_amount",
        "-discount_amount AS discount_amount",
        "-return_quantity AS quantity",
    )
    return union_all([invoice_lines, credit_lines])


# Stock on hand for each product and warehouse combination in the ledger.
STOCK_ON_HAND = LiveTable(
    "stock_on_hand",
    arrivals=_stream_ledger_entries,
    columns=(
        "product_id",
        "warehouse_id",
        "quantity AS on_hand_quantity",
        "1L AS entry_count",
        "posting_date AS last_posting_date",
        "entry_no AS last_entry_no",
    ),
    key=("product_id", "warehouse_id"),
    totals={
        **_build_sum_exprs("on_hand_quantity"),
        "entry_count": "sum(entry_count)",
        "last_posting_date": "max(last_posting_date)",
        "last_entry_no": "max(last_entry_no)",
    },
)

# Sales, returns, discounts and units per month and warehouse, from invoice and credit memo lines.
MONTHLY_SALES = LiveTable(
    "monthly_sales",
    arrivals=_stream_sales_lines,
    partner=LookupJoin(
        "sales_invoice_header",
        "sales_invoice_id",
        lambda headers: headers.select("sales_invoice_id", "posting_date"),
    ),
    columns=(
        f"{year_month('coalesce(posting_date, credit_date)')} AS year_month",
        "warehouse_id",
        "net_line_amount AS invoice_sales",
        "net_credit_amount AS return_value",
        "coalesce(net_line_amount, -net_credit_amount) AS net_sales",
        "discount_amount AS discount_value",
        "quantity AS units_sold",
        "1L AS line_count",
    ),
    key=("year_month", "warehouse_id"),
    totals={
        **_build_sum_exprs(
            "invoice_sales", "return_value", "net_sales", "discount_value", "units_sold"
        ),
        "line_count": "sum(line_count)",
    },
)

# Sent and received quantities per transfer and product, where the two differ.
OPEN_TRANSFERS = LiveTable(
    "open_transfers",
    arrivals=_stream_transfer_legs,
    columns=(
        "transfer_pair_id",
        "product_id",
        "greatest(-quantity, 0) AS sent_quantity",
        "greatest(quantity, 0) AS received_quantity",
        "-quantity AS open_quantity",
        "posting_date AS first_posting_date",
    ),
    key=("transfer_pair_id", "product_id"),
    totals={
        **_build_sum_exprs("sent_quantity", "received_quantity", "open_quantity"),
        "first_posting_date": "min(first_posting_date)",
    },
    derived={"status": _TRANSFER_STATUS},
    keep="open_quantity != 0",
)

# Each value entry joined to its ledger entry, emitted once both have arrived.
VALUED_MOVEMENTS = LiveTable(
    "valued_movements",
    arrivals=lambda context: context.stream(
        "value_entry",
        _LEDGER_ID,
        *_AMOUNT_COLUMNS,
        "posting_date AS value_posting_date",
    ),
    partner=LookupJoin(
        _LEDGER,
        _LEDGER_ID,
        lambda entries: without_copies(
            entries.select(_LEDGER_ID, *_MOVEMENT_COLUMNS, "posting_date")
        ),
    ),
    columns=(
        "value_entry_id",
        _LEDGER_ID,
        *_MOVEMENT_COLUMNS,
        "posting_date AS ledger_posting_date",
        "value_posting_date",
        *_AMOUNT_COLUMNS,
        "datediff(value_posting_date, posting_date) AS valuation_lag_days",
    ),
)

# Orders per salesperson in sliding seven-day windows, by creation time. An order's value is computed
# once, when its first lines arrive, so all lines of an order must be delivered together.
ORDER_INTAKE = LiveTable(
    "order_intake",
    arrivals=lambda context: context.stream(
        "sales_order_header", "salesperson_id", "created_at"
    ),
    partner=LookupJoin(
        "sales_order_line",
        "sales_order_id",
        lambda lines: summarize(
            lines, ["sales_order_id"], ordered_net_value="sum(net_line_amount)"
        ),
    ),
    columns=(
        f"explode(array({', '.join(f'date(created_at) - {days}' for days in range(7))})) AS window_start",
        "salesperson_id",
        "1L AS order_count",
        "ordered_net_value",
    ),
    key=("window_start", "salesperson_id"),
    totals={"order_count": "sum(order_count)", **_build_sum_exprs("ordered_net_value")},
    derived={"average_order_value": ratio("ordered_net_value", "order_count")},
)

LIVE_TABLES = {
    table.name: table
    for table in (
        STOCK_ON_HAND,
        MONTHLY_SALES,
        OPEN_TRANSFERS,
        VALUED_MOVEMENTS,
        ORDER_INTAKE,
    )
}
