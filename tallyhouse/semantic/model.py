"""The semantic model over the star schema: filtered facts, inventory position metrics and reporting dates."""

from __future__ import annotations

import threading
from collections.abc import Collection, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import DateRange
from tallyhouse.operators.execution import pin
from tallyhouse.semantic import positions
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.warehouse.facts import SNAPSHOT, Fact
from tallyhouse.warehouse.star import (
    VirtualStarSchema,
    StarSchema,
    MaterializedStarSchema,
)


class SemanticModel:
    """The data model that all measures, views and reports are evaluated against.

    The anchor dates for reporting periods are fetched lazily and cached. They then appear in
    query plans as literals, so Spark can push the date predicates down to the scans.
    """

    def __init__(self, star: StarSchema) -> None:
        self.star = star
        self._pinned_positions: DataFrame | None = None
        self._pinned_screens: set[str] = set()
        self._pinned_sales: DataFrame | None = None
        self._pinning = threading.Lock()

    @classmethod
    def stored(cls, tables: Mapping[str, DataFrame]) -> SemanticModel:
        """Create a model over materialized warehouse tables."""
        return cls(MaterializedStarSchema(tables))

    @classmethod
    def live(cls, erp: ErpDataset) -> SemanticModel:
        """Create a model directly over an ERP export. Results match those of a warehouse built from it."""
        return cls(VirtualStarSchema(erp))

    @classmethod
    def from_parquet(cls, spark: SparkSession, input_dir: str) -> SemanticModel:
        """Create a live model over a directory of Parquet exports."""
        return cls.live(ErpDataset.from_parquet(spark, input_dir))

    @cached_property
    def latest_sales_date(self) -> date | None:
        return self.star.latest_sales_date()

    @cached_property
    def snapshot_dates(self) -> DateRange:
        return self.star.snapshot_dates()

    @property
    def latest_snapshot_date(self) -> date | None:
        return None if self.snapshot_dates.is_empty else self.snapshot_dates.last

    def with_default_period(self, context: FilterContext) -> FilterContext:
        """Default to the latest twelve complete months of sales if ``context`` has no date filter."""
        return (
            context
            if context.dates
            else context.during(
                DateRange.twelve_complete_months(self.latest_sales_date)
            )
        )

    def rows(
        self, fact: Fact, columns: Collection[str], context: FilterContext = UNFILTERED
    ) -> DataFrame:
        """Return the fact rows that match the applicable filters, with at least ``columns``.

        The snapshot fact is returned as inventory positions with their metrics. These metrics are
        computed from all sales and orders before any filter is applied.
        """
        selections = context.selections_for(fact)
        required_columns = {
            *columns,
            *(selection.attribute for selection in selections),
        }
        df = (
            self._positions(required_columns)
            if fact is SNAPSHOT
            else self.star.rows(fact, required_columns)
        )
        for selection in selections:
            df = df.where(selection.condition())
        if context.dates and fact is not SNAPSHOT:
            df = self.star.within(fact, df, context.date_column(fact), [context.dates])
        return df

    def position_sales(
        self, columns: Collection[str], context: FilterContext = UNFILTERED
    ) -> DataFrame:
        """Return recent demand and trailing COGS per product and warehouse, stocked or not, with ``columns`` added.

        The aggregate is materialized once; position metrics then reuse it instead of rescanning sales.
        """
        selections = context.selections_for(SNAPSHOT)
        df = self.star.label(
            self._pin_sales(),
            {*columns, *(selection.attribute for selection in selections)},
        )
        for selection in selections:
            df = df.where(selection.condition())
        return df

    def pin_positions(self, with_turnover: bool = False) -> None:
        """Materialize the position metrics for reuse across inventory queries.

        Only views that show per-position turnover need ``with_turnover``.
        """
        metric_columns = {*positions.DEMAND_COLUMNS, *positions.AVAILABILITY_COLUMNS}
        if with_turnover:
            metric_columns.update(positions.TURNOVER_COLUMNS)
        with self._pinning:
            if not metric_columns <= self._pinned_screens:
                self._pinned_positions = pin(self._screened(metric_columns))
                self._pinned_screens = metric_columns

    def _pin_sales(self) -> DataFrame:
        with self._pinning:
            if self._pinned_sales is None:
                activity_df = positions.aggregate_sales_activity(
                    self.star, self.snapshot_dates, positions.TURNOVER_COLUMNS
                )
                self._pinned_sales = pin(activity_df)
        return self._pinned_sales

    def _positions(self, columns: set[str]) -> DataFrame:
        metric_columns = columns & {
            *positions.SALES_COLUMNS,
            *positions.AVAILABILITY_COLUMNS,
        }
        is_materialized = (
            self._pinned_positions is not None
            and metric_columns <= self._pinned_screens
        )
        return self.star.label(
            (
                self._pinned_positions
                if is_materialized
                else self._screened(metric_columns)
            ),
            columns,
        )

    def _screened(self, metric_columns: set[str]) -> DataFrame:
        df = positions.add_asset_value(self.star.rows(SNAPSHOT, SNAPSHOT.cost_columns))
        if not metric_columns.isdisjoint(positions.SALES_COLUMNS):
            activity_df = self._pinned_sales
            if activity_df is None or not metric_columns.isdisjoint(
                positions.LAST_SALE_COLUMNS
            ):
                activity_df = positions.aggregate_sales_activity(
                    self.star, self.snapshot_dates, metric_columns
                )
            df = positions.add_sales_metrics(df, activity_df, metric_columns)
        if not metric_columns.isdisjoint(positions.AVAILABILITY_COLUMNS):
            df = positions.add_availability_metrics(df, self.star)
        return df
