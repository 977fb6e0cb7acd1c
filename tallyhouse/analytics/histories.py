"""Monthly stock roll-forward, inventory turnover and order-to-return tracing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import DateRange, year_month
from tallyhouse.functions.money import coalesce_zero, sum_or_zero, total
from tallyhouse.operators.relational import with_columns, lookup_join, summarize
from tallyhouse.semantic.context import FilterContext
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.semantic.positions import COGS_LOOKBACK_DAYS, POSITION_KEY
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.staging.views import sales_order_lines
from tallyhouse.warehouse.facts import MOVEMENTS, SALES


def stock_roll_forward(model: SemanticModel) -> DataFrame:
    """Compute opening, inbound, outbound and closing stock per position for each month with movements.

    Movements are pre-aggregated by month, so the running totals process one row per position and month
    regardless of movement volume.
    """
    position_cols = ["product_id", "warehouse_id"]
    monthly_movements = summarize(
        model.rows(MOVEMENTS, [*position_cols, "inventory_value_movement_signed"]),
        [*position_cols, "trunc(posting_date, 'month') AS month_start"],
        inbound_quantity=sum_or_zero("greatest(quantity_signed, 0)"),
        outbound_quantity=sum_or_zero("greatest(-quantity_signed, 0)"),
        value_movement=sum_or_zero("inventory_value_movement_signed"),
    )
    window = f"OVER (PARTITION BY {', '.join(position_cols)} ORDER BY month_start ROWS UNBOUNDED PRECEDING)"
    balances = with_columns(
        monthly_movements,
        closing_quantity=total(f"sum(inbound_quantity - outbound_quantity) {window}"),
        closing_value=total(f"sum(value_movement) {window}"),
    )
    opening_expr = total("closing_quantity - inbound_quantity + outbound_quantity")
    return with_columns(
        balances, year_month=year_month("month_start"), opening_quantity=opening_expr
    ).selectExpr(
        *position_cols,
        "year_month",
        "opening_quantity",
        "inbound_quantity",
        "outbound_quantity",
        "closing_quantity",
        "value_movement",
        "closing_value",
    )


def turnover_on_average_stock(model: SemanticModel) -> DataFrame:
    """Compute turnover (COGS / average daily stock value) per position for the year up to the latest snapshot.

    A single snapshot may be unrepresentative, so daily stock is reconstructed from movements. Each closing
    balance carries forward until the next movement, and negative stock counts as zero. Earlier movements
    are aggregated into the period's first day, so each window partition has at most 365 rows.
    """
    period = DateRange.trailing_days(COGS_LOOKBACK_DAYS, model.latest_snapshot_date)
    movements = model.rows(
        MOVEMENTS,
        [],
        FilterContext(period if period.is_empty else DateRange(date.min, period.last)),
    )
    day_expr = f"greatest(posting_date, DATE'{period.first}') AS day"
    window = f"OVER (PARTITION BY {', '.join(POSITION_KEY)} ORDER BY day)"
    intervals = with_columns(
        summarize(movements, [*POSITION_KEY, day_expr], moved="sum(quantity_signed)"),
        stock=total(f"greatest(sum(moved) {window}, 0)"),
        days=f"datediff(coalesce(lead(day) {window}, DATE'{period.last}' + 1), day)",
    )
    avg_stock = summarize(
        intervals,
        POSITION_KEY,
        average_quantity=f"double(sum(stock * days)) / {COGS_LOOKBACK_DAYS}",
    )
    cogs = summarize(
        model.rows(SALES, ["cogs_signed"], FilterContext(period)),
        POSITION_KEY,
        cost="sum(cogs_signed)",
    )
    position_cols = ["product_id", "warehouse_id"]
    positions = model.star.label(
        avg_stock.join(cogs, list(POSITION_KEY), "left"),
        [*position_cols, "standard_unit_cost"],
    )
    avg_value_expr = "average_quantity * double(standard_unit_cost)"
    return positions.selectExpr(
        *position_cols,
        "average_quantity",
        f"{avg_value_expr} AS average_inventory_value",
        f"{coalesce_zero('cost')} AS trailing_365d_cogs",
        f"try_divide(double(coalesce(cost, 0)), {avg_value_expr}) AS average_stock_turnover",
    )


def order_to_return_trace(erp: ErpDataset) -> DataFrame:
    """Return each order line with its billed and credited totals and a billing mismatch flag.

    Each step is aggregated to its own grain before the next join, so split invoices and repeated
    returns cannot cause join fan-out.
    """
    order_line_key = ["order_no", "line_no"]
    invoice_line_key = ["invoice_no", "invoice_line_no"]
    invoice_lines = erp.rows(
        "sales_invoice_line",
        "sales_invoice_id",
        "quantity",
        "net_line_amount",
        "line_no AS invoice_line_no",
        "source_order_no AS order_no",
        "source_order_line_no AS line_no",
    )
    invoice_headers = erp.table("sales_invoice_header").selectExpr(
        "sales_invoice_id", "invoice_no", "posting_date"
    )
    credit_lines = erp.rows(
        "sales_credit_memo_line",
        "return_quantity",
        "net_credit_amount",
        "original_invoice_no AS invoice_no",
        "original_invoice_line_no AS invoice_line_no",
    )
    invoice_totals = summarize(
        lookup_join(invoice_lines, invoice_headers, ["sales_invoice_id"]),
        [*order_line_key, *invoice_line_key],
        billed_quantity="sum(quantity)",
        billed_net="sum(net_line_amount)",
        posting_date="min(posting_date)",
    )
    credit_totals = summarize(
        credit_lines,
        invoice_line_key,
        returned_quantity="sum(return_quantity)",
        credited_net="sum(net_credit_amount)",
    )
    measure_cols = [
        "billed_quantity",
        "billed_net",
        "returned_quantity",
        "credited_net",
    ]
    order_line_totals = summarize(
        lookup_join(invoice_totals, credit_totals, invoice_line_key, "left"),
        order_line_key,
        **{name: sum_or_zero(name) for name in measure_cols},
        first_invoice_date="min(posting_date)",
    )
    order_lines = lookup_join(
        sales_order_lines(erp), order_line_totals, order_line_key, "left"
    )
    realized_net_expr = total("billed_net - credited_net")
    return with_columns(
        order_lines, **{name: coalesce_zero(name) for name in measure_cols}
    ).selectExpr(
        "sales_order_line_id",
        *order_line_key,
        *measure_cols,
        f"{realized_net_expr} AS realized_net",
        "first_invoice_date",
        "billed_quantity != invoiced_quantity AS billing_mismatch",
    )
