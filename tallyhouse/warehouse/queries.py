"""Queries that build individual warehouse tables from a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.warehouse import dimensions, facts


def calendar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last dates that the date dimension must cover."""
    return dimensions.get_date_bounds(ErpDataset.from_parquet(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension with one row per day and no gaps."""
    return dimensions.dim_date(ErpDataset.from_parquet(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with deterministic surrogate keys."""
    return dimensions.CUSTOMER.build(ErpDataset.from_parquet(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with category attributes and deterministic surrogate keys."""
    return dimensions.PRODUCT.build(ErpDataset.from_parquet(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return signed invoice and credit lines with their cost of goods sold."""
    return _build_fact(facts.SALES, ErpDataset.from_parquet(spark, folder))


def fact_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with date keys for the order date and the promised delivery date."""
    return _build_fact(facts.ORDERS, ErpDataset.from_parquet(spark, folder))


def fact_inventory_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger entries with their cost and their effect on inventory value."""
    return _build_fact(facts.MOVEMENTS, ErpDataset.from_parquet(spark, folder))


def fact_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inventory snapshot valued at standard cost."""
    return _build_fact(facts.SNAPSHOT, ErpDataset.from_parquet(spark, folder))


def unresolved_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales lines excluded from the warehouse, with the reason for each."""
    return facts.find_unresolved_sales_lines(ErpDataset.from_parquet(spark, folder))


def _build_fact(fact: facts.Fact, erp: ErpDataset) -> DataFrame:
    return fact.build(erp, dimensions.build_dimensions(erp, fact.dimensions))
