"""The eighteen governed KPIs, with their definitions, underlying measures and display formats."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NumberFormat:
    """A spreadsheet-style number pattern, such as ``#,##0.00``, with an optional prefix and suffix."""

    digits: str
    prefix: str = ""
    suffix: str = ""

    @property
    def pattern(self) -> str:
        return f"{self.prefix}{self.digits}{self.suffix}"

    def render(self, value: str) -> str:
        """Return a SQL expression that formats ``value`` as locale-independent text, rounded half away from zero."""
        scale = len(self.digits.partition(".")[2])
        rounded = f"CAST({value} AS decimal(38, {scale}))"
        formatted = (
            f"format_number(abs({rounded}), {scale})"
            if "," in self.digits
            else f"string(abs({rounded}))"
        )
        return f"concat(IF({rounded} < 0, '-', ''), '{self.prefix}', {formatted}, '{self.suffix}')"


# Display formats, and each domain's display folder in the reporting tool.
EURO = NumberFormat("#,##0.00", prefix="€")
PERCENT = NumberFormat("0.0", suffix="%")
WHOLE_NUMBER = NumberFormat("#,##0")
ONE_DECIMAL = NumberFormat("0.0")
TWO_DECIMALS = NumberFormat("0.00")
DISPLAY_FOLDERS = {
    "sales": "01 Sales",
    "margin": "02 Margin",
    "inventory": "03 Inventory",
}


@dataclass(frozen=True)
class Kpi:
    """A governed KPI.

    A KPI is evaluated in two ways. Over all loaded data it is a control total that every view must
    reconcile to, and ``scope`` describes what it covers. In a report it respects the user's filters. Both
    use the measure matching the KPI's ``id`` unless ``overall`` or ``filtered`` overrides it.
    """

    id: str
    name: str
    domain: str
    format: NumberFormat
    scope: str
    meaning: str
    overall: str | None = None
    filtered: str | None = None

    @property
    def overall_measure(self) -> str:
        return self.overall or self.id

    @property
    def filtered_measure(self) -> str:
        return self.filtered or self.id


SALES_KPIS = (
    Kpi(
        "net_sales",
        "Net Sales",
        "sales",
        EURO,
        "all_loaded_sales",
        "What was billed after discounts, less what was credited back.",
    ),
    Kpi(
        "sales_growth_pct",
        "Sales Growth %",
        "sales",
        PERCENT,
        "latest_12_months_vs_previous_12_months",
        "How far net sales have moved against the year before.",
        overall="latest_year_growth_pct",
        filtered="sales_growth",
    ),
    Kpi(
        "gross_profit",
        "Gross Profit",
        "margin",
        EURO,
        "all_loaded_sales",
        "What is left of net sales once the goods are paid for.",
    ),
    Kpi(
        "gross_margin_pct",
        "Gross Margin %",
        "margin",
        PERCENT,
        "all_loaded_sales",
        "The share of net sales that is gross profit.",
        filtered="gross_margin",
    ),
    Kpi(
        "order_count",
        "Order Count",
        "sales",
        WHOLE_NUMBER,
        "all_loaded_orders",
        "How many orders were placed, billed or not.",
    ),
    Kpi(
        "average_order_value",
        "Average Order Value",
        "sales",
        EURO,
        "all_loaded_orders",
        "What an order is worth on average when it is placed.",
    ),
    Kpi(
        "active_customers",
        "Active Customers",
        "sales",
        WHOLE_NUMBER,
        "all_loaded_sales",
        "How many customers were billed or credited; reports leave out those with only free lines.",
        overall="customers_with_sales",
    ),
    Kpi(
        "units_sold",
        "Units Sold",
        "sales",
        WHOLE_NUMBER,
        "all_loaded_sales",
        "The quantity billed, less the quantity returned.",
    ),
    Kpi(
        "discount_value",
        "Discount Value",
        "margin",
        EURO,
        "all_loaded_sales",
        "The discounts given on goods that stayed sold.",
    ),
    Kpi(
        "discount_rate_pct",
        "Discount Rate %",
        "margin",
        PERCENT,
        "all_loaded_sales",
        "The share of gross sales that was given away as discount.",
        filtered="discount_rate",
    ),
    Kpi(
        "return_value",
        "Return Value",
        "margin",
        EURO,
        "all_loaded_sales",
        "What was credited back, shown as a positive amount.",
    ),
    Kpi(
        "return_rate_pct",
        "Return Rate %",
        "margin",
        PERCENT,
        "all_loaded_sales",
        "The share of billed sales that was credited back.",
        filtered="return_rate",
    ),
)
INVENTORY_KPIS = (
    Kpi(
        "inventory_value",
        "Inventory Value",
        "inventory",
        EURO,
        "latest_inventory_snapshot",
        "The stock on the shelves at standard cost.",
    ),
    Kpi(
        "inventory_turnover",
        "Inventory Turnover",
        "inventory",
        TWO_DECIMALS,
        "trailing_365d_cogs_over_current_positive_inventory_value",
        "How many times today's stock was sold, at cost, in the year up to the snapshot.",
    ),
    Kpi(
        "stock_coverage_days",
        "Stock Coverage Days",
        "inventory",
        ONE_DECIMAL,
        "current_on_hand_over_trailing_90d_average_daily_invoice_units",
        "How long the stock lasts at recent demand; without demand the control figure is 0 and reports are blank.",
        overall="stock_coverage_days_or_zero",
    ),
    Kpi(
        "slow_moving_inventory_value",
        "Slow-Moving Inventory Value",
        "inventory",
        EURO,
        "no_positive_invoice_units_in_trailing_90_days",
        "The value of stock that has not sold from its warehouse for 90 days.",
    ),
    Kpi(
        "excess_inventory_value",
        "Excess Inventory Value",
        "inventory",
        EURO,
        "inventory_above_60_days_of_trailing_90d_average_demand",
        "The value of stock that 60 days of recent demand would not use up.",
    ),
    Kpi(
        "stockout_risk_sku_count",
        "Stockout-Risk SKU Count",
        "inventory",
        WHOLE_NUMBER,
        "distinct_products_with_open_demand_above_available_quantity",
        "How many products cannot cover their open orders in some warehouse.",
    ),
)
KPIS = {kpi.id: kpi for kpi in (*SALES_KPIS, *INVENTORY_KPIS)}

# KPIs included in executive reporting.
EXECUTIVE_KPI_IDS = (
    "net_sales",
    "sales_growth_pct",
    "gross_profit",
    "gross_margin_pct",
    "inventory_value",
    "stockout_risk_sku_count",
    "active_customers",
    "excess_inventory_value",
    "slow_moving_inventory_value",
    "return_rate_pct",
    "discount_rate_pct",
)
