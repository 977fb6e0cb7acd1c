"""Read the star schema from materialized tables or directly from an ERP export."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import EMPTY_DATE_RANGE, DateRange, date_from_key
from tallyhouse.operators.relational import with_columns, lookup_join
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.warehouse.dimensions import DIMENSIONS, Dimension
from tallyhouse.warehouse.document_spans import DocumentRanges
from tallyhouse.warehouse.facts import IS_INVOICE, SALES, SNAPSHOT, Fact

_RECENT_DAYS = 7


class StarSchema(ABC):
    """Source-independent interface to the facts and their dimension attributes."""

    # Whether re-reading a fact costs only a column-pruned scan.
    CHEAP_TO_REREAD: ClassVar[bool]

    @abstractmethod
    def rows(self, fact: Fact, columns: Collection[str] = ()) -> DataFrame:
        """Return a fact's rows with dates as ``DateType`` and at least the requested columns and attributes."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return the rows of a dimension."""

    def label(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Join the dimension attributes in ``columns`` that are missing from ``df``."""
        missing_columns = set(columns) - set(df.columns)
        for dimension in DIMENSIONS:
            if attributes := [
                name for name in dimension.attributes if name in missing_columns
            ]:
                df = lookup_join(
                    df,
                    dimension.labels(self.members(dimension), attributes),
                    [dimension.key],
                )
        return df

    @abstractmethod
    def within(
        self, fact: Fact, df: DataFrame, date_column: str, ranges: Collection[DateRange]
    ) -> DataFrame:
        """Filter the fact rows in ``df`` to those whose ``date_column`` falls in any of ``ranges``."""

    @abstractmethod
    def latest_sales_date(self) -> date | None:
        """Return the latest posting date in the sales fact, or None if it is empty."""

    def snapshot_dates(self) -> DateRange:
        """Return the range from the earliest to the latest snapshot date."""
        min_date, max_date = (
            self.rows(SNAPSHOT)
            .selectExpr("min(snapshot_date)", "max(snapshot_date)")
            .first()
        )
        return DateRange(min_date, max_date) if min_date else EMPTY_DATE_RANGE


class MaterializedStarSchema(StarSchema):
    """Star schema backed by warehouse tables. A dimension is joined only when its attributes are requested."""

    CHEAP_TO_REREAD = True

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables

    def rows(self, fact: Fact, columns: Collection[str] = ()) -> DataFrame:
        date_exprs = {
            date_column: date_from_key(key) for date_column, key in fact.dates.items()
        }
        return self.label(with_columns(self._tables[fact.table], **date_exprs), columns)

    def members(self, dimension: Dimension) -> DataFrame:
        return self._tables[dimension.table]

    def within(
        self, fact: Fact, df: DataFrame, date_column: str, ranges: Collection[DateRange]
    ) -> DataFrame:
        return df.where(
            " OR ".join(
                date_range.contains_key(fact.dates[date_column])
                for date_range in ranges
            )
        )

    def latest_sales_date(self) -> date | None:
        return (
            self._tables[SALES.table]
            .selectExpr(date_from_key("max(date_key)"))
            .first()[0]
        )


class VirtualStarSchema(StarSchema):
    """Star schema resolved on the fly, for querying an export before its warehouse is built.

    Source IDs replace surrogate keys, except in the prebuilt ``dimensions`` that are passed in. Resolving a fact
    joins every dimension anyway, so rows include all attributes except captions; Spark prunes the unused ones.
    """

    CHEAP_TO_REREAD = False

    def __init__(
        self, erp: ErpDataset, dimensions: Mapping[str, DataFrame] | None = None
    ) -> None:
        self._erp = erp
        self._dimensions = dimensions or {}
        self._resolved: dict[str, DataFrame] = {}

    def rows(self, fact: Fact, columns: Collection[str] = ()) -> DataFrame:
        if fact.table not in self._resolved:
            self._resolved[fact.table] = fact.resolve(self._erp, self._dimensions)
        unused_captions = [
            name
            for dimension in fact.dimensions
            for name in dimension.captions
            if name not in columns
        ]
        df = self._resolved[fact.table].drop(*unused_captions)
        return (
            df
            if set(columns).isdisjoint(fact.cost_columns)
            else fact.add_costs(df, self._erp)
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return (
            self._dimensions[dimension.table]
            if dimension.table in self._dimensions
            else dimension.source(self._erp)
        )

    def within(
        self, fact: Fact, df: DataFrame, date_column: str, ranges: Collection[DateRange]
    ) -> DataFrame:
        df = df.where(
            " OR ".join(date_range.contains(date_column) for date_range in ranges)
        )
        return df.where(self._spans.covering(ranges)) if fact is SALES else df

    def latest_sales_date(self) -> date | None:
        """Check the last few days first: a line there nearly always resolves, which avoids scanning older data."""

        def get_latest_date(lines_df: DataFrame) -> date | None:
            latest_row = (
                lines_df.select(SALES.date).orderBy(SALES.date, ascending=False).first()
            )
            return latest_row[0] if latest_row else None

        sales_df = SALES.resolve(self._erp.with_copies(), self._dimensions)
        recent_range = DateRange.trailing_days(
            _RECENT_DAYS, self._spans.last_day("invoice")
        )
        max_invoice_date = get_latest_date(
            self.within(SALES, sales_df.where(IS_INVOICE), SALES.date, [recent_range])
        )
        if max_invoice_date is None:
            return get_latest_date(sales_df)
        max_memo_date = self._spans.last_day("credit_memo")
        if max_memo_date is None or max_memo_date <= max_invoice_date:
            return max_invoice_date
        return get_latest_date(
            self.within(
                SALES,
                sales_df,
                SALES.date,
                [DateRange(max_invoice_date, max_memo_date)],
            )
        )

    @cached_property
    def _spans(self) -> DocumentRanges:
        return DocumentRanges(self._erp)
