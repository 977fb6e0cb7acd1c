"""The six report pages. All visuals on a page share the same filter context."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.reports import customers_products, executive, inventory, margin, sales
from tallyhouse.reports.formatting import (
    FormattingRule,
    add_highlight_columns,
    diverging_sign,
    heatmap_scale,
    highlight_high,
    highlight_low,
)
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.inventory_views import inventory_risk_detail
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.warehouse.facts import SNAPSHOT


@dataclass(frozen=True)
class Visual:
    """A visual's ``data`` query and the ``highlights`` that its page adds as columns.

    ``key`` lists the columns that uniquely identify a row. It is empty if the visual only repeats data
    from other visuals on its page.
    """

    data: Callable[[SemanticModel, FilterContext], DataFrame]
    key: tuple[str, ...] = ()
    highlights: Mapping[str, FormattingRule] = field(default_factory=dict)


@dataclass(frozen=True)
class Page:
    """A page's visuals, keyed by name. A ``stock_only`` page supports only product and warehouse filters."""

    visuals: Mapping[str, Visual]
    stock_only: bool = False

    def carry_over(self, context: FilterContext) -> FilterContext:
        """Return the filters that still apply when a user navigates here from another page."""
        return (
            FilterContext(selections=context.selections_for(SNAPSHOT))
            if self.stock_only
            else context
        )

    def show(
        self,
        visual_name: str,
        model: SemanticModel,
        context: FilterContext = UNFILTERED,
    ) -> DataFrame:
        """Return the DataFrame for one visual, including any highlight columns."""
        if self.stock_only:
            model.pin_positions(with_turnover=True)
        visual = self.visuals[visual_name]
        df = visual.data(model, self.carry_over(context))
        return (
            add_highlight_columns(df, **visual.highlights) if visual.highlights else df
        )

    def answer(
        self, model: SemanticModel, context: FilterContext = UNFILTERED
    ) -> dict[str, DataFrame]:
        """Return the DataFrame for every visual on the page, keyed by visual name."""
        return {name: self.show(name, model, context) for name in self.visuals}


def _build_inventory_cards(model: SemanticModel, context: FilterContext) -> DataFrame:
    """Build the inventory cards without the combined category-warehouse grain, which users get by filtering."""
    return inventory.kpi_cards(model, context).where("grain != 'category_warehouse'")


_MARGIN_HEATMAP_RULES = {"margin_heat": heatmap_scale("gross_margin")}
_GROWTH_AND_MARGIN_RULES = {
    "growth_sign": diverging_sign("sales_growth"),
    **_MARGIN_HEATMAP_RULES,
}
_MARGIN_LEAKAGE_RULES = {
    "low_margin_attention": highlight_low("gross_margin_pct"),
    "high_discount_attention": highlight_high("discount_rate_pct"),
    "high_return_attention": highlight_high("return_rate_pct"),
}
_CARD_KEY = ("slicer", "selection")
_MONTHLY_TREND_VISUAL = Visual(sales.monthly_trend, ("year_month",))
_INVENTORY_CARDS_VISUAL = Visual(
    _build_inventory_cards, ("grain", "category_name", "warehouse_name")
)

PAGES = {
    "executive_overview": Page(
        {
            "executive_kpi_cards": Visual(executive.kpi_cards, ("kpi_id",)),
            "sales_monthly_trend": _MONTHLY_TREND_VISUAL,
            "category_portfolio": Visual(
                executive.category_portfolio, ("category_name",)
            ),
            "executive_attention": Visual(
                executive.category_attention_table, ("category_code",)
            ),
        }
    ),
    "sales_performance": Page(
        {
            "sales_kpi_cards": Visual(partial(sales.kpi_cards, slicers={}), _CARD_KEY),
            "sales_monthly_trend": _MONTHLY_TREND_VISUAL,
            "top_categories_by_sales": Visual(
                sales.top_categories, ("rank", "category_name")
            ),
            "sales_owner_matrix": Visual(
                sales.owner_matrix,
                ("level", "salesperson_name", "customer_group", "customer_name"),
                _GROWTH_AND_MARGIN_RULES,
            ),
        }
    ),
    "margin_discount": Page(
        {
            "margin_kpi_cards": Visual(
                partial(margin.kpi_cards, slicers={}), _CARD_KEY
            ),
            "customer_margin_scatter": Visual(
                margin.customer_scatter, ("customer_name",)
            ),
            "margin_leakage_by_category": Visual(
                margin.leakage_by_category, ("category_name",)
            ),
            "customer_margin_attention": Visual(
                margin.customer_attention,
                ("rank", "customer_name"),
                _MARGIN_LEAKAGE_RULES,
            ),
        }
    ),
    "customer_product": Page(
        {
            "top_customers_by_sales": Visual(
                customers_products.top_customers, ("rank", "customer_name")
            ),
            "top_products_by_profit": Visual(
                customers_products.top_products, ("rank", "product_name")
            ),
            "category_product_matrix": Visual(
                customers_products.category_matrix,
                ("level", "category_name", "product_name"),
                _MARGIN_HEATMAP_RULES,
            ),
            "customer_group_matrix": Visual(
                customers_products.customer_matrix,
                ("level", "customer_group", "customer_name"),
                _GROWTH_AND_MARGIN_RULES,
            ),
            "product_margin_scatter": Visual(
                customers_products.product_scatter, ("product_name",)
            ),
            "customer_product_detail": Visual(
                customers_products.detail_table, ("customer_name", "product_name")
            ),
        }
    ),
    "inventory_overview": Page(
        {
            "inventory_kpi_cards": _INVENTORY_CARDS_VISUAL,
            "inventory_value_by_category": Visual(inventory.value_by_category),
            "category_stock_efficiency": Visual(inventory.category_efficiency),
            "warehouse_inventory_matrix": Visual(inventory.warehouse_matrix),
        },
        stock_only=True,
    ),
    "inventory_risk": Page(
        {
            "inventory_kpi_cards": _INVENTORY_CARDS_VISUAL,
            "position_coverage_scatter": Visual(
                inventory.position_scatter, ("product_name", "warehouse_name")
            ),
            "inventory_risk_detail": Visual(
                inventory_risk_detail, ("product_id", "warehouse_id")
            ),
            "excess_inventory_by_category": Visual(inventory.excess_by_category),
            "warehouse_risk_matrix": Visual(inventory.warehouse_risk_matrix),
            "position_attention_table": Visual(inventory.position_table),
        },
        stock_only=True,
    ),
}
