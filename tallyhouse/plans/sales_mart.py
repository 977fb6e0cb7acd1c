"""Incremental loads of the sales fact table from new documents and late-arriving costs and customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.execution import run_concurrently, pin, materialize_all
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import (
    constant_rows,
    with_columns,
    lookup_join,
    union_all,
    without_copies,
)
from tallyhouse.plans.changes import upsert_dim_customer
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.schemas import TYPED_TABLES
from tallyhouse.sources.store import DraftVersion, TableStore
from tallyhouse.warehouse.dimensions import DIMENSIONS, build_dimensions
from tallyhouse.warehouse.facts import IS_SALES_VALUE, SALES

_HEADERS = "sales_invoice_header"
_VALUES = "value_entry"
_INVOICE_LINES = "sales_invoice_line"
_CREDIT_LINES = "sales_credit_memo_line"
_DOCUMENT_TYPES = {_INVOICE_LINES: "invoice", _CREDIT_LINES: "credit_memo"}
_LINE_KEY = ["source_document_type", "source_line_id"]
_COST_JOIN_KEYS = {
    "document_no": "source_document_no",
    "document_line_no": "source_line_no",
}


class SalesMart:
    """The sales fact and its dimensions in a dedicated store, updated incrementally to match a full rebuild.

    The store also holds unresolved lines and the rows that later batches may reference: invoice headers,
    sales costs, and credit lines, whose attribution a late-arriving invoice can change. Each batch scans some
    columns of these tables, but resolves and writes only the affected lines, and is published atomically.
    """

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._fact = KeyedTable(store, SALES.table, _LINE_KEY)

    def exists(self) -> bool:
        """Return whether the first batch has been applied."""
        return self._fact.exists()

    def tables(self) -> dict[str, DataFrame]:
        """Return the current fact table and its four dimensions in the format ``SemanticModel.stored`` expects."""
        version = self._store.current()
        fact = (
            self._fact.read(version)
            .where("resolves")
            .selectExpr(SALES.key, *SALES.columns)
        )
        return {
            SALES.table: fact,
            **{dimension.table: version[dimension.table] for dimension in DIMENSIONS},
        }

    def apply(self, batch: ErpDataset) -> None:
        """Upsert a batch with any of invoice headers and lines, credit lines, value entries and customer records.

        The first batch must also include master data, customers and products. Rows may arrive out of order or
        more than once. Surrogate keys never change, and new lines get keys greater than all existing ones.
        """
        if not self._store.current():
            self._store.publish(build_dimensions(batch))
        if batch.has("export_record"):
            upsert_dim_customer(self._store, batch.table("export_record"))

        spark = self._store.spark
        draft = self._store.draft()
        retained_tables = (_HEADERS, _CREDIT_LINES, _VALUES)
        new_rows = run_concurrently(
            spark,
            {
                name: partial(_insert_new_rows, draft, name, batch)
                for name in retained_tables
            },
        )
        lines_to_resolve = materialize_all(
            spark, _get_lines_to_resolve(draft, batch, new_rows)
        )
        documents = ErpDataset(
            spark, {**lines_to_resolve, _HEADERS: draft[_HEADERS]}, deduplicated=True
        )
        resolved = pin(
            SALES.resolve(documents, draft).selectExpr(
                *SALES.columns[: -len(SALES.cost_columns)]
            )
        )
        unresolved = {
            name: _get_unresolved_lines(name, lines, resolved)
            for name, lines in lines_to_resolve.items()
        }
        draft.replace_all(
            {_pending_table_name(name): lines for name, lines in unresolved.items()}
        )

        changes = with_columns(resolved, resolves="true", **{SALES.key: "bigint(NULL)"})
        last_key = 0
        if SALES.table in draft:
            existing = self._fact.read(draft).drop(*SALES.cost_columns)
            changes = pin(
                _build_upsert_rows(
                    existing,
                    resolved,
                    draft[_pending_table_name(_CREDIT_LINES)],
                    new_rows[_VALUES],
                )
            )
            last_key = draft.notes["last_key"]
        changes = pin(_with_costs(changes, draft[_VALUES]))
        rows_without_key = changes.where(f"{SALES.key} IS NULL").drop(SALES.key)
        inserts = number_rows(
            rows_without_key, SALES.key, SALES.key_order, after=last_key
        )
        self._fact.stage(
            draft, inserts.unionByName(changes.where(f"{SALES.key} IS NOT NULL"))
        )
        draft.publish(last_key=last_key + inserts.count())


def _pending_table_name(name: str) -> str:
    return f"waiting_{name}"


def _get_delivered_rows(batch: ErpDataset, name: str) -> DataFrame:
    return (
        batch.rows(name)
        if batch.has(name)
        else constant_rows(batch.spark, [], TYPED_TABLES[name].ddl)
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` whose key is in ``keys_df``. Avoids shuffling ``df`` when the key set is small."""
    return lookup_join(
        df, keys_df.selectExpr(*join_keys).distinct(), join_keys, "left_semi"
    )


def _insert_new_rows(draft: DraftVersion, name: str, batch: ErpDataset) -> DataFrame:
    """Append the batch rows that are not yet in the stored table and return them."""
    df = _get_delivered_rows(batch, name).where(
        IS_SALES_VALUE if name == _VALUES else "true"
    )
    join_keys = [TYPED_TABLES[name].key]
    if name in draft:
        if not batch.has(name):
            return df
        df = df.join(
            _filter_by_keys(draft[name], batch.table(name), join_keys),
            join_keys,
            "left_anti",
        )
    draft.append(name, df)
    return draft.read(name, slice(-1, None))


def _get_lines_to_resolve(
    draft: DraftVersion, batch: ErpDataset, new_rows: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return incoming lines, pending lines, and credit lines that reference a new invoice."""
    lines_to_resolve = {
        _INVOICE_LINES: _get_delivered_rows(batch, _INVOICE_LINES),
        _CREDIT_LINES: new_rows[_CREDIT_LINES],
    }
    if SALES.table not in draft:
        return lines_to_resolve
    invoice_numbers = new_rows[_HEADERS].selectExpr("invoice_no AS original_invoice_no")
    lines_to_resolve[_CREDIT_LINES] = lines_to_resolve[_CREDIT_LINES].unionByName(
        _filter_by_keys(draft[_CREDIT_LINES], invoice_numbers, invoice_numbers.columns)
    )
    return {
        name: without_copies(lines.unionByName(draft[_pending_table_name(name)]))
        for name, lines in lines_to_resolve.items()
    }


def _get_unresolved_lines(
    name: str, lines: DataFrame, resolved: DataFrame
) -> DataFrame:
    key = TYPED_TABLES[name].key
    resolved_keys = resolved.where(
        f"source_document_type = '{_DOCUMENT_TYPES[name]}'"
    ).selectExpr(f"source_line_id AS {key}")
    return lines.join(resolved_keys, [key], "left_anti")


def _build_upsert_rows(
    existing: DataFrame,
    resolved: DataFrame,
    pending_credits: DataFrame,
    new_costs: DataFrame,
) -> DataFrame:
    """Return resolved lines with any existing surrogate key, plus stored lines that have new costs or no longer resolve.

    Lines that no longer resolve are soft-deleted, so they reuse their surrogate key if they resolve again.
    """
    resolved_rows = with_columns(resolved, resolves="true")
    pending_keys = pending_credits.selectExpr(
        "'credit_memo'", "sales_credit_memo_line_id"
    ).toDF(*_LINE_KEY)
    reprocessed = pin(
        _filter_by_keys(
            existing,
            union_all([resolved_rows.select(_LINE_KEY), pending_keys]),
            _LINE_KEY,
        )
    )
    rows_with_new_costs = _filter_by_keys(
        existing,
        new_costs.withColumnsRenamed(_COST_JOIN_KEYS),
        list(_COST_JOIN_KEYS.values()),
    )
    return union_all(
        [
            resolved_rows.join(
                reprocessed.select(*_LINE_KEY, SALES.key), _LINE_KEY, "left"
            ),
            with_columns(
                reprocessed.where("resolves").join(
                    pending_keys, _LINE_KEY, "left_semi"
                ),
                resolves="false",
            ),
            rows_with_new_costs.join(reprocessed, _LINE_KEY, "left_anti"),
        ]
    )


def _with_costs(lines: DataFrame, value_entries: DataFrame) -> DataFrame:
    """Add costs to each line by summing all value entries received for it so far."""
    cost_keys = lines.selectExpr(
        *(
            f"{fact_column} AS {entry_column}"
            for entry_column, fact_column in _COST_JOIN_KEYS.items()
        )
    )
    cost_tables = {
        _VALUES: _filter_by_keys(value_entries, cost_keys, list(_COST_JOIN_KEYS))
    }
    return SALES.add_costs(
        lines, ErpDataset(lines.sparkSession, cost_tables, deduplicated=True)
    )
