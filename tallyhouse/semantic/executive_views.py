"""Executive views of sales, margin, inventory and inventory risk by category."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.money import exceeds, ratio, sum_or_zero
from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import with_columns, summarize, with_scalar_struct
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.model import SemanticModel


@dataclass(frozen=True)
class AttentionThresholds:
    """Thresholds for margin gap (percentage points), excess inventory share and materiality (share of total)."""

    margin_points: float = 5
    excess_share: Decimal = Decimal("0.25")
    material_share: Decimal = Decimal("0.02")


def executive_category(
    model: SemanticModel, context: FilterContext = UNFILTERED
) -> DataFrame:
    """Return one row per category code with sales or inventory, labeled with its first name in sort order."""
    measures = [
        "net_sales",
        "gross_profit",
        "gross_margin_pct",
        "discount_rate_pct",
        "return_rate_pct",
        "inventory_value",
        "slow_moving_inventory_value",
        "excess_inventory_value",
        "stockout_risk_sku_count",
        "excess_inventory_share",
    ]
    categories = evaluate(
        model, measures, ["category_code"], context, first_of=["category_name"]
    )
    return categories.withColumnRenamed("first_category_name", "category_name")


def executive_attention(
    categories: DataFrame, thresholds: AttentionThresholds = AttentionThresholds()
) -> DataFrame:
    """Return the material rows of ``executive_category`` with low margin, high excess inventory or stockout risk."""
    categories = pin(categories)
    overall = summarize(
        categories,
        material_sales=f"{thresholds.material_share:f} * abs({sum_or_zero('net_sales')})",
        material_stock=f"{thresholds.material_share:f} * abs({sum_or_zero('inventory_value')})",
        margin_pct=ratio("sum(gross_profit)", "sum(net_sales)", 100),
    )
    high_excess_expr = f"inventory_value > 0 AND excess_inventory_value >= {thresholds.excess_share:f} * inventory_value"
    flagged = with_columns(
        with_scalar_struct(categories, overall),
        low_margin_flag=exceeds(
            "overall.margin_pct", "gross_margin_pct", thresholds.margin_points
        ),
        excess_inventory_flag=high_excess_expr,
        availability_risk_flag="stockout_risk_sku_count > 0",
        material_flag="net_sales >= overall.material_sales OR inventory_value >= overall.material_stock",
    ).drop("discount_rate_pct", "return_rate_pct", "excess_inventory_share", "overall")
    signal_count_expr = "int(low_margin_flag) + int(excess_inventory_flag) + int(availability_risk_flag)"
    with_signal_count = flagged.selectExpr(
        "*", f"{signal_count_expr} AS attention_signal_count"
    )
    return with_signal_count.where("material_flag AND attention_signal_count > 0")
