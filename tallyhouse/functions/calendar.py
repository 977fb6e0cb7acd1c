"""Date keys, month labels and the date ranges that measures are evaluated over."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

_DAY = timedelta(days=1)
# Look names up directly: date_format converts through the session time zone, which may skip a calendar day.
_MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(date_col: str) -> str:
    """Return SQL that converts a date to a yyyyMMdd integer key."""
    return f"(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}))"


def date_from_key(key_col: str) -> str:
    """Return SQL that converts a yyyyMMdd integer key to a date."""
    return f"make_date(int({key_col} div 10000), int({key_col} div 100 % 100), {key_col} % 100)"


def month_from_key(key_col: str) -> str:
    """Return SQL that formats a yyyyMMdd integer key as yyyy-MM."""
    return f"concat(lpad({key_col} div 10000, 4, '0'), '-', lpad({key_col} div 100 % 100, 2, '0'))"


def year_month(date_col: str) -> str:
    """Return SQL that formats a date as yyyy-MM."""
    return f"left(string({date_col}), 7)"


def month_name(date_col: str) -> str:
    """Return SQL for the English month name of a date."""
    return f"array{_MONTH_NAMES}[month({date_col}) - 1]"


def day_name(date_col: str) -> str:
    """Return SQL for the English weekday name of a date."""
    return f"array{_DAY_NAMES}[weekday({date_col})]"


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date, clamping 29 February to the 28th in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, monthrange(year, day.month)[1]))


def days_before(day: date, days: int) -> date:
    """Subtract ``days`` from a date, clamping the result to ``date.min``."""
    return date.fromordinal(max(day.toordinal() - days, 1))


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``.

    The factory methods take an anchor date. They return an empty range if the anchor is ``None``,
    as it is for an empty table.
    """

    first: date
    last: date

    @classmethod
    def trailing_days(cls, days: int, end_date: date | None) -> DateRange:
        """Return the range of ``days`` days ending on ``end_date``."""
        return (
            cls(days_before(end_date, days - 1), end_date)
            if end_date
            else EMPTY_DATE_RANGE
        )

    @classmethod
    def trailing_year(cls, as_of: date | None, years_back: int = 0) -> DateRange:
        """Return the twelve months ending ``years_back`` years before ``as_of``."""
        return (
            cls(
                years_before(as_of, years_back + 1) + _DAY,
                years_before(as_of, years_back),
            )
            if as_of
            else EMPTY_DATE_RANGE
        )

    @classmethod
    def twelve_complete_months(cls, as_of: date | None) -> DateRange:
        """Return the last twelve complete calendar months ending on or before ``as_of``."""
        if as_of is None:
            return EMPTY_DATE_RANGE
        end_date = as_of if as_of == month_end(as_of) else as_of.replace(day=1) - _DAY
        return cls(month_end(years_before(end_date, 1)) + _DAY, end_date)

    @property
    def is_empty(self) -> bool:
        return self.first > self.last

    def overlaps(self, other: DateRange) -> bool:
        """Return whether the two ranges share at least one day."""
        return max(self.first, other.first) <= min(self.last, other.last)

    def prior_year(self) -> DateRange:
        """Shift the range back one year. A range ending on a month end still does, including in leap years."""
        if self.is_empty:
            return self
        end_date = years_before(self.last, 1)
        return DateRange(
            years_before(self.first, 1),
            month_end(end_date) if self.last == month_end(self.last) else end_date,
        )

    def month_starts(self) -> list[date]:
        """Return the first day of every month that overlaps the range."""
        if self.is_empty:
            return []
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.first, self.last)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(first_month, last_month + 1)
        ]

    def contains(self, date_col: str) -> str:
        """Return a SQL predicate that checks whether a date column is within the range."""
        return f"({date_col} >= DATE'{self.first}' AND {date_col} <= DATE'{self.last}')"

    def contains_key(self, key_col: str) -> str:
        """Return a SQL predicate that checks whether a yyyyMMdd key column is within the range."""
        return f"({key_col} >= {self.first:%Y%m%d} AND {key_col} <= {self.last:%Y%m%d})"


EMPTY_DATE_RANGE = DateRange(date(1970, 1, 2), date(1970, 1, 1))
