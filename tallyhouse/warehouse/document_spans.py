"""Data skipping by period for sales lines and costs, which have no document date to filter on.

An ERP numbers its documents sequentially, so filtering on a period's min and max document ID and
number excludes nearly all other periods, and the filter can be pushed down to Parquet.
Out-of-sequence numbers only widen the ranges; a line within the period is never excluded.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, Row
from pyspark.sql.functions import col, lit

from tallyhouse.functions.calendar import DateRange
from tallyhouse.operators.relational import summarize
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.staging.views import sales_documents

_RANGE_COLUMNS = ("document_id", "document_no")


class DocumentRanges:
    """Min/max statistics for an export's invoices and credit memos, with one row per month and document type."""

    def __init__(self, erp: ErpDataset) -> None:
        self._months = summarize(
            sales_documents(erp),
            ["trunc(posting_date, 'month')", "document_type"],
            **{
                column: f"array(min({column}), max({column}))"
                for column in ("posting_date", *_RANGE_COLUMNS)
            },
        ).collect()

    def last_day(self, document_type: str) -> date | None:
        """Return the latest posting date for the given document type."""
        return max(
            (
                month.posting_date[1]
                for month in self._months
                if month.document_type == document_type
            ),
            default=None,
        )

    def covering(self, date_ranges: Collection[DateRange]) -> Column:
        """Return a sales fact predicate that matches at least every line posted within ``date_ranges``."""
        months_by_type: dict[str, list[Row]] = {}
        for month in self._months:
            if any(
                date_range.overlaps(DateRange(*month.posting_date))
                for date_range in date_ranges
            ):
                months_by_type.setdefault(month.document_type, []).append(month)

        def build_range_predicate(column: str) -> Column:
            type_bounds = (
                [bound for month in months for bound in month[column]]
                for _, months in sorted(months_by_type.items())
            )
            return reduce(
                or_,
                (
                    col(f"source_{column}").between(min(bounds), max(bounds))
                    for bounds in type_bounds
                ),
                lit(False),
            )

        return reduce(and_, map(build_range_predicate, _RANGE_COLUMNS))
