"""Analytics queries over a directory of Parquet exports. Sketches and models are saved to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    category_tree,
    estimates,
    histories,
    line_models,
    segments,
)
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import TableStore


def stock_roll_forward(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly quantity and value roll-forward for each stock position."""
    return histories.stock_roll_forward(SemanticModel.from_parquet(spark, input_dir))


def turnover_on_average_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each position's turnover on average daily stock over the trailing year."""
    return histories.turnover_on_average_stock(
        SemanticModel.from_parquet(spark, input_dir)
    )


def order_to_return_trace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each order line to its invoices and credit memos."""
    return histories.order_to_return_trace(ErpDataset.from_parquet(spark, input_dir))


def category_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's parent, root, depth and path."""
    return category_tree.category_hierarchy(ErpDataset.from_parquet(spark, input_dir))


def category_tree_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up sales, profit and active customers through the category hierarchy."""
    erp = ErpDataset.from_parquet(spark, input_dir)
    return category_tree.category_tree_sales(erp, SemanticModel.live(erp))


def approx_active_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate active customers by month and category from stored sketches."""
    sketches = estimates.build_customer_sketches(
        SemanticModel.from_parquet(spark, input_dir)
    )
    version = TableStore.scratch(spark, "sketches").publish(
        {"customer_sketch": sketches}
    )
    return estimates.estimate_active_customers(version["customer_sketch"])


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and approximate quantiles of order value."""
    return estimates.estimate_order_value_quantiles(
        SemanticModel.from_parquet(spark, input_dir)
    )


def return_risk_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict return probability for the trailing year's invoice lines, training on earlier data."""
    erp = ErpDataset.from_parquet(spark, input_dir)
    training_df, scoring_df = line_models.split_by_date(
        line_models.build_return_features(erp, SemanticModel.live(erp))
    )
    risk_model = line_models.fit_return_risk(
        training_df, TableStore.scratch(spark, "return-risk")
    )
    predictions = line_models.score_return_risk(scoring_df, risk_model)
    return predictions.selectExpr(
        "sales_invoice_line_id", "returned", "return_probability"
    )


def expected_discount_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute expected and excess discounts for the trailing year's invoice lines, training on earlier data."""
    lines = line_models.build_discount_features(
        SemanticModel.from_parquet(spark, input_dir)
    )
    training_df, scoring_df = line_models.split_by_date(lines)
    discount_model = line_models.fit_expected_discount(
        training_df, TableStore.scratch(spark, "expected-discount")
    )
    predictions = line_models.score_discounts(scoring_df, discount_model)
    return predictions.selectExpr(
        "sales_invoice_line_id", "discount_rate", "expected_rate", "excess_discount"
    )


def customer_margin_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster customers into five segments by net sales, margin, discount rate and return rate."""
    return segments.customer_margin_segments(
        SemanticModel.from_parquet(spark, input_dir)
    )
