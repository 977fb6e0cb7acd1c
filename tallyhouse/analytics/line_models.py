"""Return risk and expected discount models for invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.analytics.credibility import RateModel
from tallyhouse.functions.calendar import DateRange
from tallyhouse.functions.money import ratio
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import lookup_join
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.facts import IS_INVOICE, SALES

SCORING_WINDOW_DAYS = 365

_RETURN_FACTORS = {
    "category": "product_category_id",
    "customer_group": "customer_group",
    "product": "product_id",
    "customer": "customer_id",
}
_DISCOUNT_FACTORS = {
    "customer_group": "customer_group",
    "quantity_band": "floor(log2(quantity_signed) * 2)",
    "category": "product_category_id",
    "customer": "customer_id",
}
_LINE_COLUMNS = ("source_line_id AS sales_invoice_line_id", "posting_date")
_CUSTOMER_PRODUCT_COLUMNS = ("customer_id", "customer_group", "product_category_id")


def split_by_date(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into training and scoring sets, holding out the latest ``SCORING_WINDOW_DAYS`` days for scoring."""
    lines = materialize_as_table(lines)
    latest_date = lines.selectExpr("max(posting_date)").first()[0]
    is_recent = DateRange.trailing_days(SCORING_WINDOW_DAYS, latest_date).contains(
        "posting_date"
    )
    return lines.where(f"NOT {is_recent}"), lines.where(is_recent)


def build_return_features(erp: ErpDataset, model: SemanticModel) -> DataFrame:
    """Select invoice lines with a positive quantity, labeled ``returned`` if a credit memo line references them."""
    feature_cols = [*_CUSTOMER_PRODUCT_COLUMNS, "product_id"]
    invoice_lines = model.rows(SALES, feature_cols).where(
        f"{IS_INVOICE} AND quantity_signed > 0"
    )
    credit_refs = erp.table("sales_credit_memo_line").selectExpr(
        "original_invoice_no AS source_document_no",
        "original_invoice_line_no AS source_line_no",
        "true AS cited",
    )
    labeled = lookup_join(
        invoice_lines,
        credit_refs.distinct(),
        ["source_document_no", "source_line_no"],
        "left",
    )
    return labeled.selectExpr(
        *_LINE_COLUMNS, *feature_cols, "cited IS NOT NULL AS returned"
    )


def fit_return_risk(training_df: DataFrame, store: TableStore) -> RateModel:
    """Fit and save a model of return rates by product and customer from ``build_return_features`` output."""
    return RateModel.fit(
        training_df, "returned", _RETURN_FACTORS, relative=True, store=store
    )


def score_return_risk(lines: DataFrame, risk_model: RateModel) -> DataFrame:
    """Add each line's ``return_probability``."""
    return risk_model.predict(lines, "return_probability")


def build_discount_features(model: SemanticModel) -> DataFrame:
    """Select invoice lines with a positive amount before and after discount, and add their ``discount_rate``."""
    is_charged = f"{IS_INVOICE} AND gross_sales_signed > 0 AND discount_signed < gross_sales_signed"
    return (
        model.rows(SALES, _CUSTOMER_PRODUCT_COLUMNS)
        .where(is_charged)
        .selectExpr(
            *_LINE_COLUMNS,
            *_CUSTOMER_PRODUCT_COLUMNS,
            "quantity_signed",
            "gross_sales_signed",
            f"{ratio('discount_signed', 'gross_sales_signed')} AS discount_rate",
        )
    )


def fit_expected_discount(training_df: DataFrame, store: TableStore) -> RateModel:
    """Fit and save a model of discounts by customer, quantity and category from ``build_discount_features`` output."""
    return RateModel.fit(
        training_df, "discount_rate", _DISCOUNT_FACTORS, relative=False, store=store
    )


def score_discounts(lines: DataFrame, discount_model: RateModel) -> DataFrame:
    """Add each line's ``expected_rate`` and ``excess_discount`` (actual minus expected discount amount)."""
    excess_expr = "(discount_rate - expected_rate) * double(gross_sales_signed)"
    return discount_model.predict(lines, "expected_rate").selectExpr(
        "*", f"{excess_expr} AS excess_discount"
    )
