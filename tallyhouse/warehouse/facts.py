"""The four fact tables: staged rows joined to the dimensions, with costs and surrogate keys added.

Rows with a null or unmatched foreign key are excluded. The reconciliations count these rows,
and ``find_unresolved_sales_lines`` lists the excluded sales lines.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import date_key
from tallyhouse.functions.money import cast_amount
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import with_columns, lookup_join, summarize
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.staging import views as staging
from tallyhouse.warehouse.dimensions import DIMENSIONS, PRODUCT, WAREHOUSE, Dimension

IS_INVOICE = "source_document_type = 'invoice'"
IS_CREDIT = "source_document_type = 'credit_memo'"
IS_SALES_VALUE = "document_type IN ('sales_invoice', 'sales_credit_memo')"

# Whether a ledger entry increases inventory value (1), decreases it (-1) or has no effect (0).
_STOCK_DIRECTION = """CASE
    WHEN entry_type IN ('purchase_receipt', 'positive_adjustment', 'transfer_in') THEN 1
    WHEN entry_type IN ('sale', 'negative_adjustment', 'transfer_out') THEN -1
    ELSE int(entry_type = 'sales_return' AND quantity_signed > 0)
END"""


@dataclass(frozen=True)
class Fact:
    """Definition of a fact table.

    ``source`` returns the staged rows. ``dates`` maps each date column to its date key column.
    ``add_costs`` adds ``cost_columns``; it is a separate step because it can be the most expensive
    join and many queries do not need it. ``key`` is the surrogate key, assigned in ``key_order``.
    """

    table: str
    key: str
    source: Callable[[ErpDataset], DataFrame]
    dates: Mapping[str, str]
    dimensions: tuple[Dimension, ...]
    own_columns: tuple[str, ...]
    key_order: tuple[str, ...]
    cost_columns: tuple[str, ...] = ()
    add_costs: Callable[[DataFrame, ErpDataset], DataFrame] = lambda df, erp: df

    @property
    def columns(self) -> list[str]:
        """The output columns that follow the surrogate key."""
        dimension_keys = [dimension.key for dimension in self.dimensions]
        return [
            *self.dates.values(),
            *dimension_keys,
            *self.own_columns,
            *self.cost_columns,
        ]

    @property
    def date(self) -> str:
        """The fact's default date column."""
        return next(iter(self.dates))

    @property
    def attributes(self) -> list[str]:
        """The dimension attributes that the fact can be filtered and grouped by."""
        return [name for dimension in self.dimensions for name in dimension.attributes]

    def resolve(
        self, erp: ErpDataset, dimension_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the staged rows that match every dimension, with dimension keys and attributes added.

        For a dimension missing from ``dimension_tables``, the ID is used in place of the surrogate key.
        """
        df = self.source(erp)
        for dimension in self.dimensions:
            if dimension.table in dimension_tables:
                df = dimension.resolve(df, dimension_tables[dimension.table])
            else:
                df = dimension.resolve_in_source(df, erp)
        return with_columns(
            df,
            **{
                key_column: date_key(date_column)
                for date_column, key_column in self.dates.items()
            },
        )

    def unnumbered(
        self, erp: ErpDataset, dimension_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Build the fact table without its surrogate key, avoiding the sort."""
        return self.add_costs(self.resolve(erp, dimension_tables), erp).selectExpr(
            *self.columns
        )

    def build(
        self, erp: ErpDataset, dimension_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Build the fact table, sorted by its consecutive surrogate key."""
        df = self.add_costs(self.resolve(erp, dimension_tables), erp)
        projected_df = df.selectExpr(*dict.fromkeys([*self.columns, *self.key_order]))
        return number_rows(projected_df, self.key, self.key_order).selectExpr(
            self.key, *self.columns
        )


def _stage_sales_lines(erp: ErpDataset) -> DataFrame:
    source_columns = (
        "document_type",
        "document_id",
        "document_no",
        "line_no",
        "line_id",
    )
    return staging.sales_document_lines(erp, with_origin=False).withColumnsRenamed(
        {c: f"source_{c}" for c in source_columns}
    )


def _add_cogs(sales: DataFrame, erp: ErpDataset) -> DataFrame:
    """Add cost of goods sold as the sum of each document line's value entries, including later corrections."""
    value_entries = erp.rows(
        "value_entry",
        "document_type",
        "document_no",
        "document_line_no",
        "cost_amount_actual",
    )
    costs = summarize(
        value_entries.where(IS_SALES_VALUE),
        [
            "document_no AS source_document_no",
            "document_line_no AS source_line_no",
            "IF(document_type = 'sales_invoice', 'invoice', 'credit_memo') AS source_document_type",
        ],
        cost="sum(cost_amount_actual)",
    )
    sales_with_costs = lookup_join(
        sales,
        costs,
        ["source_document_no", "source_line_no", "source_document_type"],
        "left",
    )
    return with_columns(
        sales_with_costs, cogs_signed=cast_amount("coalesce(cost, 0)")
    ).drop("cost")


def _stage_valued_movements(erp: ErpDataset) -> DataFrame:
    """Add cost and inventory value change to ledger entries; the latter is signed by stock direction, not by cost."""
    join_keys = ["inventory_ledger_entry_id"]
    costs = summarize(
        erp.rows("value_entry", *join_keys, "cost_amount_actual"),
        join_keys,
        cost="sum(cost_amount_actual)",
    )
    cost_expr = cast_amount("coalesce(cost, 0)")
    # The join key is unique on both sides, so there is no skew and the join can reuse their partitioning.
    return with_columns(
        staging.inventory_movements(erp).join(costs, join_keys, "left"),
        actual_cost_amount=cost_expr,
        inventory_value_movement_signed=cast_amount(
            f"abs({cost_expr}) * {_STOCK_DIRECTION}"
        ),
    )


def _add_standard_value(balances: DataFrame, erp: ErpDataset) -> DataFrame:
    return with_columns(
        balances,
        unit_cost_at_snapshot="standard_unit_cost",
        inventory_value_standard_cost=cast_amount(
            "round(on_hand_quantity * standard_unit_cost, 4)"
        ),
    )


SALES = Fact(
    table="fact_sales",
    key="sales_fact_key",
    source=_stage_sales_lines,
    dates={"posting_date": "date_key"},
    dimensions=DIMENSIONS,
    own_columns=(
        "source_document_type",
        "source_document_id",
        "source_document_no",
        "source_line_no",
        "source_line_id",
        "quantity_signed",
        "gross_sales_signed",
        "discount_signed",
        "net_sales_signed",
    ),
    key_order=(
        "date_key",
        "source_document_no",
        "source_line_no",
        "source_document_type",
        "source_line_id",
    ),
    cost_columns=("cogs_signed",),
    add_costs=_add_cogs,
)
ORDERS = Fact(
    table="fact_sales_order",
    key="sales_order_fact_key",
    source=lambda erp: staging.sales_order_lines(erp).withColumnRenamed(
        "net_line_amount", "net_order_amount"
    ),
    dates={
        "order_date": "order_date_key",
        "promised_delivery_date": "promised_delivery_date_key",
    },
    dimensions=DIMENSIONS,
    own_columns=(
        "sales_order_id",
        "order_no",
        "sales_order_line_id",
        "line_no",
        "order_status",
        "line_status",
        "ordered_quantity",
        "shipped_quantity",
        "invoiced_quantity",
        "outstanding_quantity",
        "net_order_amount",
    ),
    key_order=("order_date_key", "order_no", "line_no", "sales_order_line_id"),
)
MOVEMENTS = Fact(
    table="fact_inventory_movement",
    key="inventory_movement_fact_key",
    source=_stage_valued_movements,
    dates={"posting_date": "date_key"},
    dimensions=(PRODUCT, WAREHOUSE),
    own_columns=(
        "inventory_ledger_entry_id",
        "entry_no",
        "entry_type",
        "document_type",
        "document_no",
        "document_line_no",
        "source_entity_type",
        "source_entity_id",
        "transfer_pair_id",
        "quantity_signed",
        "actual_cost_amount",
        "inventory_value_movement_signed",
    ),
    key_order=("entry_no", "inventory_ledger_entry_id"),
)
SNAPSHOT = Fact(
    table="fact_inventory_snapshot",
    key="inventory_snapshot_fact_key",
    source=staging.inventory_balances,
    dates={"snapshot_date": "date_key"},
    dimensions=(PRODUCT, WAREHOUSE),
    own_columns=("on_hand_quantity", "reserved_quantity", "available_quantity"),
    key_order=("product_key", "warehouse_key", "inventory_balance_id"),
    cost_columns=("unit_cost_at_snapshot", "inventory_value_standard_cost"),
    add_costs=_add_standard_value,
)
FACTS = (SALES, ORDERS, MOVEMENTS, SNAPSHOT)


def find_unresolved_sales_lines(erp: ErpDataset) -> DataFrame:
    """Return the invoice and credit lines excluded from the sales fact, each with its first failed lookup."""
    lines = staging.invoice_lines(erp, with_origin=False, keep_orphans=True)
    lines = lines.unionByName(staging.credit_lines(erp, with_origin=False))
    for dimension in DIMENSIONS:
        dimension_ids = dimension.source(erp).selectExpr(
            dimension.id, f"true AS has_{dimension.name}"
        )
        lines = lookup_join(lines, dimension_ids, [dimension.id], "left")
    when_clauses = " ".join(
        f"WHEN has_{dimension.name} IS NULL THEN '{dimension.name}'"
        for dimension in DIMENSIONS
    )
    reason_expr = f"CASE WHEN document_no IS NULL THEN 'header' {when_clauses} END"
    flagged_lines = lines.selectExpr(
        "document_type", "line_id", f"{reason_expr} AS reason", "net_sales_signed"
    )
    return flagged_lines.where("reason IS NOT NULL")
