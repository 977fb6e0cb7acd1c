"""Staging views over a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.staging import views


def stg_customer(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return all customers with their assigned salesperson."""
    return views.customers(ErpDataset.from_parquet(spark, export_dir))


def stg_product(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return products with their category."""
    return views.products(ErpDataset.from_parquet(spark, export_dir))


def stg_sales_order_line(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return sales order lines joined to their headers."""
    return views.sales_order_lines(ErpDataset.from_parquet(spark, export_dir))


def stg_sales_document_line(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the union of invoice and credit memo lines with signed values."""
    return views.sales_document_lines(ErpDataset.from_parquet(spark, export_dir))


def stg_inventory_movement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return inventory ledger entries with signed quantities."""
    return views.inventory_movements(ErpDataset.from_parquet(spark, export_dir))


def stg_value_movement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return value entries with their product and warehouse."""
    return views.value_movements(ErpDataset.from_parquet(spark, export_dir))


def stg_inventory_balance(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the inventory balance snapshot."""
    return views.inventory_balances(ErpDataset.from_parquet(spark, export_dir))


def stg_purchase_receipt_line(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return purchase receipt lines joined to their headers."""
    return views.purchase_receipt_lines(ErpDataset.from_parquet(spark, export_dir))


def stg_warehouse_transfer_line(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return warehouse transfer lines joined to their headers."""
    return views.warehouse_transfer_lines(ErpDataset.from_parquet(spark, export_dir))
