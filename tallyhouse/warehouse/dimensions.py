"""The date dimension and the four conformed dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import date_key, day_name, month_name, year_month
from tallyhouse.operators.execution import run_concurrently
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import lookup_join, summarize, union_all
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.staging import views as staging


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension: its source and the attributes that facts can be filtered and grouped by.

    ``aliases`` maps attribute names to stored columns whose names would be ambiguous alongside fact columns.
    ``captions`` are display attributes of a single member; they are joined after aggregation, not to fact rows.
    """

    name: str
    source: Callable[[ErpDataset], DataFrame]
    columns: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)
    captions: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def attributes(self) -> tuple[str, ...]:
        return (self.id, *self.columns, *self.aliases)

    def build(self, erp: ErpDataset) -> DataFrame:
        """Build the dimension table. Surrogate keys start at 1 in ID order, so rebuilds are deterministic."""
        return number_rows(self.source(erp), self.key, [self.id])

    def labels(self, dimension_df: DataFrame, attributes: Iterable[str]) -> DataFrame:
        """Select the surrogate key and ``attributes``, using the ID as the key if ``dimension_df`` has none."""
        key_expr = (
            self.key if self.key in dimension_df.columns else f"{self.id} AS {self.key}"
        )
        return dimension_df.selectExpr(
            key_expr,
            *(f"{self.aliases.get(name, name)} AS {name}" for name in attributes),
        )

    def resolve(self, df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Inner join ``df`` to ``dimension_df`` on the ID, adding the dimension's key and attributes."""
        return lookup_join(df, self.labels(dimension_df, self.attributes), [self.id])

    def resolve_in_source(self, df: DataFrame, erp: ErpDataset) -> DataFrame:
        """Resolve ``df`` directly against the source, avoiding the sort needed to build the dimension."""
        return self.resolve(df, self.source(erp))


class _ProductDimension(Dimension):
    """The product dimension, which is the only one whose source is a join."""

    def resolve_in_source(self, df: DataFrame, erp: ErpDataset) -> DataFrame:
        """Join products and then categories as base tables, whose sizes Spark knows at planning time."""
        products = erp.table("erp_product")
        product_attributes = self.labels(
            products, (name for name in self.attributes if name in products.columns)
        )
        return lookup_join(
            lookup_join(df, product_attributes, [self.id]),
            staging.categories(erp),
            ["product_category_id"],
        )


def _stage_customers(erp: ErpDataset) -> DataFrame:
    # A sale is attributed to the salesperson on its document, not to the customer's current salesperson.
    return staging.customers(erp).drop("salesperson_id")


def _stage_warehouses(erp: ErpDataset) -> DataFrame:
    return erp.master("warehouse").selectExpr(
        "master_id AS warehouse_id",
        "master_code AS warehouse_code",
        "master_name AS warehouse_name",
        "region_code AS region",
        "active_flag",
    )


def _stage_salespeople(erp: ErpDataset) -> DataFrame:
    return erp.master("salesperson").selectExpr(
        "master_id AS salesperson_id",
        "master_code AS salesperson_code",
        "master_name AS display_name",
        "region_code AS sales_region",
        "active_flag",
    )


CUSTOMER = Dimension(
    "customer",
    _stage_customers,
    (
        "customer_no",
        "customer_name",
        "customer_group",
        "country_code",
        "postal_region",
        "payment_terms_code",
        "blocked_flag",
    ),
    captions=("customer_no", "customer_name"),
)
PRODUCT = _ProductDimension(
    "product",
    staging.products,
    (
        "product_no",
        "product_name",
        "product_category_id",
        "category_code",
        "category_name",
        "base_unit_of_measure",
        "standard_unit_cost",
        "preferred_supplier_id",
        "discontinued_flag",
    ),
    captions=("product_no", "product_name"),
)
WAREHOUSE = Dimension(
    "warehouse",
    _stage_warehouses,
    ("warehouse_code", "warehouse_name"),
    {"warehouse_region": "region"},
)
SALESPERSON = Dimension(
    "salesperson",
    _stage_salespeople,
    ("salesperson_code", "sales_region"),
    {"salesperson_name": "display_name"},
)
DIMENSIONS = (CUSTOMER, PRODUCT, WAREHOUSE, SALESPERSON)


def build_dimensions(
    erp: ErpDataset, dimensions: Iterable[Dimension] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Build dimensions concurrently and return them keyed by table name."""
    return run_concurrently(
        erp.spark,
        {dimension.table: partial(dimension.build, erp) for dimension in dimensions},
    )


# The source columns that determine the start and end of the date dimension.
_START_DATE_COLUMNS = {
    "sales_order_header": "order_date",
    "sales_invoice_header": "posting_date",
    "inventory_ledger_entry": "posting_date",
}
_END_DATE_COLUMNS = {
    "sales_order_line": "promised_delivery_date",
    "sales_credit_memo_line": "posting_date",
    "inventory_balance": "snapshot_date",
    "inventory_ledger_entry": "posting_date",
}


def get_date_bounds(erp: ErpDataset) -> DataFrame:
    """Return one row with the ``first_date`` and ``last_date`` that the date dimension must cover."""
    dates = union_all(
        erp.table(name).selectExpr(
            f"date({_START_DATE_COLUMNS.get(name, 'NULL')}) AS opens",
            f"date({_END_DATE_COLUMNS.get(name, 'NULL')}) AS closes",
        )
        for name in {**_START_DATE_COLUMNS, **_END_DATE_COLUMNS}
    )
    return summarize(dates, first_date="min(opens)", last_date="max(closes)")


def dim_date(erp: ErpDataset) -> DataFrame:
    """Build the date dimension: one row per day within the bounds, with ISO weeks and English day and month names."""
    bounds = get_date_bounds(erp).where("first_date <= last_date")
    days = bounds.selectExpr(
        "explode(sequence(unix_date(first_date), unix_date(last_date))) AS epoch_day"
    )
    return days.selectExpr("date_from_unix_date(epoch_day) AS full_date").selectExpr(
        f"{date_key('full_date')} AS date_key",
        "full_date",
        "year(full_date) AS calendar_year",
        "quarter(full_date) AS calendar_quarter",
        "month(full_date) AS calendar_month",
        f"{month_name('full_date')} AS month_name",
        f"{year_month('full_date')} AS year_month",
        "weekofyear(full_date) AS iso_week",
        "day(full_date) AS day_of_month",
        "weekday(full_date) + 1 AS iso_day_of_week",
        f"{day_name('full_date')} AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
    )
