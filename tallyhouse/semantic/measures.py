"""Central definitions of all measures.

An aggregate sums or counts one fact over one period. A formula combines aggregates after grouping,
so ratios are recomputed at every grain and never summed. To add a measure, add an entry
to ``AGGREGATES`` or ``FORMULAS``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

from tallyhouse.functions.money import growth, ratio, total
from tallyhouse.semantic.positions import DEMAND_LOOKBACK_DAYS
from tallyhouse.warehouse.facts import (
    IS_CREDIT,
    IS_INVOICE,
    ORDERS,
    SALES,
    SNAPSHOT,
    Fact,
)

_AGGREGATE_SQL_TEMPLATES = {
    "sum": total("sum({})"),
    "count": "count({})",
    "distinct": "count(DISTINCT {})",
}


class Period(Enum):
    """The date range that an aggregate covers. Only the first two depend on the user's date filter."""

    SELECTED = auto()
    SELECTED_A_YEAR_EARLIER = auto()
    YEAR_TO_LATEST_SALE = auto()
    YEAR_BEFORE_THAT = auto()
    YEAR_TO_SNAPSHOT = auto()
    AT_SNAPSHOT = auto()


@dataclass(frozen=True)
class Aggregate:
    """The ``sum``, ``count`` or ``distinct`` count of a fact's ``field``.

    ``where`` is a predicate on a single fact column and must start with that column's name.
    """

    fact: Fact
    function: str
    field: str
    where: str | None = None
    period: Period = Period.SELECTED
    zero_if_empty: bool = True

    @property
    def fields(self) -> tuple[str, ...]:
        """The fact columns that the aggregate reads."""
        return (self.field, self.where.split()[0]) if self.where else (self.field,)

    @property
    def is_additive(self) -> bool:
        """Whether partial aggregates can be summed to a coarser grain."""
        return self.function != "distinct"

    def value(self, period_filter: str | None = None) -> str:
        """Return SQL that yields the field for rows matching ``where`` and ``period_filter``, and null otherwise."""
        predicate = " AND ".join(filter(None, [self.where, period_filter]))
        return f"IF({predicate}, {self.field}, NULL)" if predicate else self.field

    def sql(self, period_filter: str | None = None) -> str:
        """Return the aggregate expression over rows matching ``where`` and ``period_filter``."""
        return _AGGREGATE_SQL_TEMPLATES[self.function].format(self.value(period_filter))

    def rolled_up(self, column: str) -> str:
        """Return SQL that rolls up ``column``, which holds partial aggregates or, for distinct counts, the values."""
        return (
            _AGGREGATE_SQL_TEMPLATES[self.function].format(column)
            if self.function != "count"
            else f"sum({column})"
        )


def _snapshot_aggregate(
    function: str, field: str, where: str | None = None
) -> Aggregate:
    return Aggregate(SNAPSHOT, function, field, where, Period.AT_SNAPSHOT)


AGGREGATES = {
    "gross_sales": Aggregate(SALES, "sum", "gross_sales_signed"),
    "net_sales": Aggregate(SALES, "sum", "net_sales_signed"),
    "cogs": Aggregate(SALES, "sum", "cogs_signed"),
    "units_sold": Aggregate(SALES, "sum", "quantity_signed"),
    "discount_value": Aggregate(SALES, "sum", "discount_signed"),
    "invoice_sales": Aggregate(SALES, "sum", "net_sales_signed", IS_INVOICE),
    "credit_memo_sales": Aggregate(SALES, "sum", "net_sales_signed", IS_CREDIT),
    "sales_line_count": Aggregate(SALES, "count", "net_sales_signed"),
    "active_customers": Aggregate(
        SALES, "distinct", "customer_key", "net_sales_signed != 0"
    ),
    "customers_with_sales": Aggregate(SALES, "distinct", "customer_key"),
    "net_sales_py": Aggregate(
        SALES,
        "sum",
        "net_sales_signed",
        period=Period.SELECTED_A_YEAR_EARLIER,
        zero_if_empty=False,
    ),
    "net_sales_latest_year": Aggregate(
        SALES, "sum", "net_sales_signed", period=Period.YEAR_TO_LATEST_SALE
    ),
    "net_sales_year_before": Aggregate(
        SALES, "sum", "net_sales_signed", period=Period.YEAR_BEFORE_THAT
    ),
    "cogs_ttm": Aggregate(SALES, "sum", "cogs_signed", period=Period.YEAR_TO_SNAPSHOT),
    "ordered_net_value": Aggregate(ORDERS, "sum", "net_order_amount"),
    "outstanding_quantity": Aggregate(ORDERS, "sum", "outstanding_quantity"),
    "order_count": Aggregate(ORDERS, "distinct", "sales_order_id"),
    "inventory_value": _snapshot_aggregate("sum", "positive_inventory_value"),
    "on_hand_quantity": _snapshot_aggregate("sum", "on_hand_quantity"),
    "recent_demand": _snapshot_aggregate("sum", "trailing_90d_invoice_units"),
    "slow_moving_inventory_value": _snapshot_aggregate(
        "sum", "positive_inventory_value", "slow_moving_flag"
    ),
    "excess_inventory_value": _snapshot_aggregate("sum", "excess_inventory_value_60d"),
    "stockout_risk_sku_count": _snapshot_aggregate(
        "distinct", "product_key", "stockout_risk_flag"
    ),
}

# Rates are fractions; names ending in _pct are the same rates as percentages.
FORMULAS = {
    "gross_profit": total("net_sales - cogs"),
    "return_value": "-credit_memo_sales",
    "gross_margin": ratio("net_sales - cogs", "net_sales"),
    "gross_margin_pct": ratio("net_sales - cogs", "net_sales", 100),
    "discount_rate": ratio("discount_value", "gross_sales"),
    "discount_rate_pct": ratio("discount_value", "gross_sales", 100),
    "return_rate": ratio("-credit_memo_sales", "invoice_sales"),
    "return_rate_pct": ratio("-credit_memo_sales", "invoice_sales", 100),
    "sales_growth": growth("net_sales", "net_sales_py"),
    "latest_year_growth_pct": growth(
        "net_sales_latest_year", "net_sales_year_before", 100
    ),
    "average_order_value": ratio("ordered_net_value", "order_count"),
    "inventory_turnover": ratio("cogs_ttm", "inventory_value"),
    "stock_coverage_days": ratio(
        "on_hand_quantity", "recent_demand", DEMAND_LOOKBACK_DAYS
    ),
    "stock_coverage_days_or_zero": f"coalesce({ratio('on_hand_quantity', 'recent_demand', DEMAND_LOOKBACK_DAYS)}, 0D)",
    "excess_inventory_share": ratio("excess_inventory_value", "inventory_value"),
}


def get_required_aggregates(measures: Iterable[str]) -> dict[str, Aggregate]:
    """Return the aggregates that ``measures`` depend on, keyed by name."""
    aggregates = {}
    for measure in measures:
        if measure not in AGGREGATES and measure not in FORMULAS:
            raise ValueError(f"Unknown measure {measure!r}")
        tokens = re.findall(r"\w+", FORMULAS.get(measure, measure))
        aggregates.update(
            {token: AGGREGATES[token] for token in tokens if token in AGGREGATES}
        )
    return aggregates
