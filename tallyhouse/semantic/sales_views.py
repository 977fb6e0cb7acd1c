"""Sales and margin views over the full history: monthly totals, ranked drivers and margin exceptions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import year_month
from tallyhouse.functions.money import exceeds
from tallyhouse.operators.execution import pin
from tallyhouse.operators.ranking import dense_ranks
from tallyhouse.operators.relational import with_columns, with_scalar_struct
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.grouping import MONTH
from tallyhouse.semantic.model import SemanticModel

_MARGIN_MEASURES = (
    "net_sales",
    "gross_profit",
    "gross_margin_pct",
    "units_sold",
    "discount_value",
    "discount_rate_pct",
    "return_value",
    "return_rate_pct",
)
# Group-by attributes per entity type. Including category_code lets products roll up to categories.
_ENTITY_ATTRIBUTES = {
    "customer": ("customer_id", "customer_name", "customer_group"),
    "product": ("product_id", "product_name", "category_name", "category_code"),
    "category": ("category_code",),
}
# Key, label and group columns per entity type. Categories that share a code are merged under the minimum name.
_ENTITY_LABEL_COLUMNS = {
    **_ENTITY_ATTRIBUTES,
    "category": ("category_code", "first_category_name", "first_category_name"),
}


@dataclass(frozen=True)
class ExceptionThresholds:
    """Exception thresholds, in percentage points from the overall rate, and the minimum material share of sales."""

    margin_points: float = 5
    discount_points: float = 2
    return_points: float = 2
    material_share: Decimal = Decimal("0.005")


def sales_margin_monthly(model: SemanticModel) -> DataFrame:
    """Return sales, margin, discount, return, customer and order measures for every month with sales."""
    measures = [
        *_MARGIN_MEASURES,
        "active_customers",
        "order_count",
        "average_order_value",
    ]
    monthly_df = evaluate(model, [*measures, "sales_line_count"], [MONTH]).where(
        "sales_line_count > 0"
    )
    return monthly_df.selectExpr(
        MONTH, f"{year_month(MONTH)} AS year_month", *measures
    ).orderBy(MONTH)


def aggregate_by_entity(
    model: SemanticModel,
    entity_types: Iterable[str] = _ENTITY_ATTRIBUTES,
    context: FilterContext = UNFILTERED,
) -> DataFrame:
    """Aggregate margin measures per customer, product and category, plus a grand total row of type ``all``.

    The result is computed in one pass over sales and materialized, because downstream views read it repeatedly.
    """
    levels = {
        entity_type: _ENTITY_ATTRIBUTES[entity_type] for entity_type in entity_types
    }

    def build_label_expr(index: int, alias: str) -> str:
        when_clauses = " ".join(
            f"WHEN {name!r} THEN {_ENTITY_LABEL_COLUMNS[name][index]}"
            for name in levels
        )
        return f"CASE level {when_clauses} END AS {alias}"

    label_exprs = [
        build_label_expr(*item)
        for item in enumerate(["entity_key", "entity_label", "entity_group"])
    ]
    totals_df = evaluate(
        model,
        _MARGIN_MEASURES,
        {**levels, "all": ()},
        context,
        first_of=["category_name"],
    )
    return pin(
        totals_df.selectExpr("level AS entity_type", *label_exprs, *_MARGIN_MEASURES)
    )


def sales_margin_drivers(totals_df: DataFrame) -> DataFrame:
    """Add dense ranks within each entity type to the entities from ``aggregate_by_entity``."""
    rank_columns = {
        "net_sales_rank": "net_sales",
        "gross_profit_rank": "gross_profit",
        "discount_rate_rank": "discount_rate_pct",
        "return_rate_rank": "return_rate_pct",
    }
    return dense_ranks(
        totals_df.where("entity_type != 'all'"),
        "entity_type",
        "entity_key",
        rank_columns,
    )


def sales_margin_exceptions(
    totals_df: DataFrame, thresholds: ExceptionThresholds = ExceptionThresholds()
) -> DataFrame:
    """Filter ``aggregate_by_entity`` output to material customers and products whose rates breach ``thresholds``."""
    entities_df = totals_df.where("entity_type IN ('customer', 'product')")
    flagged_df = with_columns(
        with_scalar_struct(entities_df, totals_df.where("entity_type = 'all'")),
        low_margin_flag=exceeds(
            "overall.gross_margin_pct", "gross_margin_pct", thresholds.margin_points
        ),
        high_discount_flag=exceeds(
            "discount_rate_pct", "overall.discount_rate_pct", thresholds.discount_points
        ),
        high_return_flag=exceeds(
            "return_rate_pct", "overall.return_rate_pct", thresholds.return_points
        ),
        material_sales_flag=f"net_sales >= {thresholds.material_share:f} * abs(overall.net_sales)",
    ).drop("units_sold", "overall")
    exception_count_expr = (
        "int(low_margin_flag) + int(high_discount_flag) + int(high_return_flag)"
    )
    return flagged_df.selectExpr(
        "*", f"{exception_count_expr} AS exception_count"
    ).where("material_sales_flag AND exception_count > 0")
