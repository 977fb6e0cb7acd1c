"""Queries that compute report visuals with default filters from a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import customers_products, executive, inventory, margin, sales
from tallyhouse.semantic.model import SemanticModel


def executive_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the executive page's six KPI cards."""
    return executive.kpi_cards(SemanticModel.from_parquet(spark, folder))


def category_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, margin and inventory value by category."""
    return executive.category_portfolio(SemanticModel.from_parquet(spark, folder))


def category_attention_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return material categories with low margin, high excess inventory or stockout risk in the default period."""
    return executive.category_attention_table(SemanticModel.from_parquet(spark, folder))


def sales_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales KPI cards for every slicer selection."""
    return sales.kpi_cards(SemanticModel.from_parquet(spark, folder))


def sales_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit and growth for each of the latest twelve complete months."""
    return sales.monthly_trend(SemanticModel.from_parquet(spark, folder))


def top_categories_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by net sales."""
    return sales.top_categories(SemanticModel.from_parquet(spark, folder))


def sales_owner_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and orders by salesperson, customer group and customer."""
    return sales.owner_matrix(SemanticModel.from_parquet(spark, folder))


def margin_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin KPI cards for every slicer selection."""
    return margin.kpi_cards(SemanticModel.from_parquet(spark, folder))


def customer_margin_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and margin by customer."""
    return margin.customer_scatter(SemanticModel.from_parquet(spark, folder))


def margin_leakage_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return discount and return values by category."""
    return margin.leakage_by_category(SemanticModel.from_parquet(spark, folder))


def customer_margin_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twelve customers by net sales with a margin, discount or return exception."""
    return margin.customer_attention(SemanticModel.from_parquet(spark, folder))


def top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by net sales."""
    return customers_products.top_customers(SemanticModel.from_parquet(spark, folder))


def top_products_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by gross profit."""
    return customers_products.top_products(SemanticModel.from_parquet(spark, folder))


def cross_filter_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer and product rankings for every selectable category."""
    return customers_products.rankings_per_category(
        SemanticModel.from_parquet(spark, folder)
    )


def category_product_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, margin and leakage by category and product."""
    return customers_products.category_matrix(SemanticModel.from_parquet(spark, folder))


def customer_group_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, growth, margin and leakage by customer group and customer."""
    return customers_products.customer_matrix(SemanticModel.from_parquet(spark, folder))


def matrix_attention_format(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conditional formatting for the customer matrix."""
    return customers_products.customer_matrix_formats(
        SemanticModel.from_parquet(spark, folder)
    )


def product_margin_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and margin by product."""
    return customers_products.product_scatter(SemanticModel.from_parquet(spark, folder))


def customer_product_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, units and margin by customer and product."""
    return customers_products.detail_table(SemanticModel.from_parquet(spark, folder))


def inventory_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inventory KPI cards for every category and warehouse selection."""
    return inventory.kpi_cards(SemanticModel.from_parquet(spark, folder))


def inventory_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories ranked by inventory value."""
    return inventory.value_by_category(SemanticModel.from_parquet(spark, folder))


def excess_inventory_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories ranked by excess inventory value."""
    return inventory.excess_by_category(SemanticModel.from_parquet(spark, folder))


def category_stock_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock coverage and turnover by category."""
    return inventory.category_efficiency(SemanticModel.from_parquet(spark, folder))


def warehouse_inventory_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory efficiency by warehouse, with a grand total and highlight flags."""
    return inventory.warehouse_matrix(SemanticModel.from_parquet(spark, folder))


def warehouse_risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory risk by warehouse, with a grand total and highlight flags."""
    return inventory.warehouse_risk_matrix(SemanticModel.from_parquet(spark, folder))


def position_coverage_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock coverage and inventory value by product and warehouse."""
    return inventory.position_scatter(SemanticModel.from_parquet(spark, folder))


def position_attention_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory risk metrics and flags by product and warehouse."""
    return inventory.position_table(SemanticModel.from_parquet(spark, folder))
