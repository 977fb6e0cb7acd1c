"""Queries that backfill each live table by streaming a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_scratch_path
from tallyhouse.streaming import tables
from tallyhouse.streaming.live_table import StreamContext, LiveTable


def stream_stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock on hand per product and warehouse."""
    return _run_backfill(tables.STOCK_ON_HAND, spark, folder)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, returns and discounts per month and warehouse."""
    return _run_backfill(tables.MONTHLY_SALES, spark, folder)


def stream_open_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers whose sent and received quantities differ."""
    return _run_backfill(tables.OPEN_TRANSFERS, spark, folder)


def stream_valued_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger entries joined to their value entries."""
    return _run_backfill(tables.VALUED_MOVEMENTS, spark, folder)


def stream_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return order totals per salesperson over a sliding seven-day window."""
    return _run_backfill(tables.ORDER_INTAKE, spark, folder)


def _run_backfill(table: LiveTable, spark: SparkSession, folder: str) -> DataFrame:
    return table.catch_up(
        StreamContext(spark, folder, new_scratch_path(spark, table.name))
    )
