"""Compute inventory balances from the ledger and open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import coalesce_zero, sum_or_zero, total
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import lookup_join, summarize, union_all
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import StoreVersion, TableStore

_POSITION_KEY = ("product_id", "warehouse_id")
_QUANTITY_COLUMNS = ("on_hand_quantity", "reserved_quantity", "available_quantity")


def compute_position_balances(erp: ErpDataset) -> DataFrame:
    """Compute on-hand, reserved and available quantities for each position in the ledger or order lines."""
    movements = erp.rows(
        "inventory_ledger_entry", *_POSITION_KEY, "quantity"
    ).selectExpr(*_POSITION_KEY, "quantity")
    order_lines = erp.table("sales_order_line").selectExpr(
        *_POSITION_KEY, "outstanding_quantity"
    )
    on_hand = sum_or_zero("quantity")
    reserved = sum_or_zero("outstanding_quantity")
    return summarize(
        union_all([movements, order_lines]).dropna(subset=_POSITION_KEY),
        _POSITION_KEY,
        on_hand_quantity=on_hand,
        reserved_quantity=reserved,
        available_quantity=total(f"{on_hand} - {reserved}"),
    )


def post_inventory_balance(erp: ErpDataset, store: TableStore) -> StoreVersion:
    """Publish the result of ``build_closing_snapshot`` as ``inventory_balance``."""
    return store.publish({"inventory_balance": build_closing_snapshot(erp)})


def build_closing_snapshot(erp: ErpDataset) -> DataFrame:
    """Return balances for every product and warehouse combination as of the latest ledger posting date."""
    max_posting_date = (
        erp.table("inventory_ledger_entry").selectExpr("max(posting_date)").scalar()
    )
    positions = _generate_all_positions(erp).join(
        compute_position_balances(erp), list(_POSITION_KEY), "left"
    )
    return positions.withColumn("snapshot_date", max_posting_date).selectExpr(
        "concat_ws('-', 'IB', product_id, warehouse_id) AS inventory_balance_id",
        *_POSITION_KEY,
        "snapshot_date",
        *(f"{coalesce_zero(name)} AS {name}" for name in _QUANTITY_COLUMNS),
    )


def stockout_adjustment_candidate(erp: ErpDataset) -> DataFrame:
    """Return the position with the highest reserved quantity and the write-off that would leave it one unit short.

    Used to simulate a stockout, which is only needed if no position is already out of stock.
    """
    sort_key = "struct(-reserved_quantity, on_hand_quantity, product_id, warehouse_id)"
    summary = summarize(
        compute_position_balances(erp),
        candidate=f"min_by(struct(*), {sort_key}) FILTER (WHERE reserved_quantity > 0)",
        adjustment_needed="bool_and(available_quantity > 0)",
    )
    write_off = total("-(candidate.available_quantity + 1)")
    return summary.where("candidate IS NOT NULL").selectExpr(
        "candidate.*", f"{write_off} AS adjustment_quantity", "adjustment_needed"
    )


def _generate_all_positions(erp: ErpDataset) -> DataFrame:
    """Cross join products and warehouses by exploding a warehouse index, so neither side has to fit in memory."""
    warehouses = number_rows(
        erp.master("warehouse").selectExpr("master_id AS warehouse_id"),
        "slot",
        ["warehouse_id"],
    )
    warehouse_index = f"explode(sequence(1L, {max(warehouses.count(), 1)}L)) AS slot"
    return lookup_join(
        erp.table("erp_product").selectExpr("product_id", warehouse_index),
        warehouses,
        ["slot"],
    ).drop("slot")
