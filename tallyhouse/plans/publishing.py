"""Publish governed views, the BI model and report pages from the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from tallyhouse.functions.calendar import month_from_key
from tallyhouse.functions.money import sum_or_zero, total
from tallyhouse.operators.execution import run_concurrently
from tallyhouse.operators.relational import with_columns, summarize, union_all
from tallyhouse.plans.outcome import Publication, publish_checked
from tallyhouse.quality.constraints import dangling_references
from tallyhouse.quality.views import (
    check_view_invariants,
    reconcile_report_views,
    reconcile_semantic_layer,
)
from tallyhouse.reports.pages import PAGES, Visual
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.inventory_views import inventory_position
from tallyhouse.semantic.layer import build_governed_views
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.sources.store import StoreVersion, TableStore
from tallyhouse.warehouse.dimensions import DIMENSIONS
from tallyhouse.warehouse.facts import ORDERS, SALES, SNAPSHOT

_POSITIONS_TABLE = "inventory_position"
_DIMENSION_KEYS = {
    "dim_date": "date_key",
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
}
# The date key used to partition each BI fact table by month, and each table's amount column.
_PARTITION_DATE_KEYS = {SALES.table: "date_key", ORDERS.table: "order_date_key"}
_AMOUNT_COLUMNS = {
    SALES.table: "net_sales_signed",
    ORDERS.table: "net_order_amount",
    _POSITIONS_TABLE: "positive_inventory_value",
}

# The BI model's foreign keys and the dimensions they reference. Inventory is a current snapshot with no date key.
RELATIONSHIPS = {
    table: {
        **dict.fromkeys(date_keys, "dim_date"),
        **{dimension.key: dimension.table for dimension in dimensions},
    }
    for table, date_keys, dimensions in [
        (SALES.table, SALES.dates.values(), SALES.dimensions),
        (ORDERS.table, ORDERS.dates.values(), ORDERS.dimensions),
        (_POSITIONS_TABLE, (), SNAPSHOT.dimensions),
    ]
}


def publish_semantic_layer(
    warehouse: Mapping[str, DataFrame], store: TableStore
) -> Publication:
    """Build all governed views from one warehouse build, reconcile the stored results, and publish them."""
    model = SemanticModel.stored(warehouse)
    draft = store.draft()
    draft.replace_all(build_governed_views(store.spark, model))
    publication = publish_checked(
        draft,
        reconcile_semantic_layer(
            model.star, draft["kpi_reference"], draft[_POSITIONS_TABLE]
        ),
        reconcile_report_views(draft),
        check_view_invariants(draft),
    )
    publication.tables.create_views()
    return publication


def describe_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return each view's row count, plus its total net sales and inventory value where available."""

    def sum_first_available(view_df: DataFrame, *candidate_cols: str) -> str:
        return next(
            (sum_or_zero(name) for name in candidate_cols if name in view_df.columns),
            total("NULL"),
        )

    return union_all(
        summarize(
            view_df,
            view_name=repr(name),
            row_count="count(*)",
            sales_total=sum_first_available(view_df, "net_sales"),
            inventory_total=sum_first_available(
                view_df, "inventory_value", "positive_inventory_value"
            ),
        )
        for name, view_df in views.items()
    )


def publish_bi_model(
    warehouse: Mapping[str, DataFrame], store: TableStore
) -> Publication:
    """Publish the eight tables that the BI tool imports, and check their referential integrity.

    Fact tables are partitioned by ``year_month``. They are already sorted by date, so no shuffle is
    needed and a large month is spread across many tasks.
    """
    draft = store.draft()

    def write_table(name: str) -> None:
        if name in _PARTITION_DATE_KEYS:
            draft.replace(
                name,
                with_columns(
                    warehouse[name],
                    year_month=month_from_key(_PARTITION_DATE_KEYS[name]),
                ),
                ["year_month"],
            )
        elif name == _POSITIONS_TABLE:
            draft.replace(name, inventory_position(SemanticModel.stored(warehouse)))
        else:
            draft.replace(name, warehouse[name])

    run_concurrently(
        store.spark,
        {
            name: partial(write_table, name)
            for name in [*RELATIONSHIPS, *_DIMENSION_KEYS]
        },
    )
    return publish_checked(
        draft,
        dangling_references(draft, RELATIONSHIPS, _DIMENSION_KEYS, id_type="bigint"),
    )


def describe_bi_model(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the BI model's row counts and amount totals: per month for fact tables, overall for the others."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        amount_expr = (
            sum_or_zero(_AMOUNT_COLUMNS[name])
            if name in _AMOUNT_COLUMNS
            else total("NULL")
        )
        aggregates = {"row_count": "count(*)", "amount_total": amount_expr}
        if name in _PARTITION_DATE_KEYS:
            summary_df = summarize(df, ["year_month"], **aggregates)
        else:
            summary_df = summarize(df, year_month="'all'", **aggregates)
        return summary_df.selectExpr(f"'{name}' AS table_name", "*")

    return union_all(describe_table(name, df) for name, df in tables.items())


def publish_pages(
    model: SemanticModel,
    pages: Collection[str],
    store: TableStore,
    context: FilterContext = UNFILTERED,
) -> StoreVersion:
    """Publish report pages under the given filter context, leaving the store's other pages unchanged.

    Each visual is written to the table ``visual_table_name(page, name)``. The filters that each page
    applied are recorded in the store version's metadata, keyed by page name.
    """
    draft = store.draft()

    def write_visual(page: str, name: str) -> None:
        draft.replace(
            visual_table_name(page, name), PAGES[page].show(name, model, context)
        )

    visual_ids = [(page, name) for page in pages for name in PAGES[page].visuals]
    run_concurrently(
        store.spark,
        {
            visual_table_name(*visual_id): partial(write_visual, *visual_id)
            for visual_id in visual_ids
        },
    )
    return draft.publish(
        **{page: PAGES[page].carry_over(context).as_json() for page in pages}
    )


def visual_table_name(page: str, name: str) -> str:
    """Return the table name for a page's visual."""
    return f"{page}__{name}"


def describe_pages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the published pages into one long-format table, by page, visual, up to four keys and measure."""

    def unpivot_visual(page: str, name: str, visual: Visual) -> DataFrame:
        df = tables[visual_table_name(page, name)].drop(*visual.highlights)
        value_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType | BooleanType)
        ]
        measure_exprs = [
            f"'{measure}', double({measure})"
            for measure in value_cols
            if measure not in visual.key
        ]
        key_exprs = [
            f"string({column}) AS key_{index}"
            for index, column in enumerate([*visual.key, *["NULL"] * 3][:4], 1)
        ]
        stack_expr = f"stack({len(measure_exprs)}, {', '.join(measure_exprs)}) AS (measure, numeric_value)"
        return df.selectExpr(
            f"'{page}' AS page_id", f"'{name}' AS visual", *key_exprs, stack_expr
        )

    return union_all(
        unpivot_visual(page, name, visual)
        for page in PAGES
        for name, visual in PAGES[page].visuals.items()
        if visual.key and visual_table_name(page, name) in tables
    )
