"""The grain of a report: its group-by attributes, with optional subtotal levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import aliased_columns, summarize
from tallyhouse.warehouse.dimensions import DIMENSIONS

MONTH = "month_start"
QUARTER = "quarter_start"
YEAR = "year_start"
CALENDAR_UNITS = {MONTH: "month", QUARTER: "quarter", YEAR: "year"}

Levels = Mapping[str | int, Sequence[str]]

_DIMENSION_KEY_BY_ATTRIBUTE = {
    attribute: dimension.key
    for dimension in DIMENSIONS
    for attribute in dimension.attributes
}


def drill_levels(*hierarchy: str) -> Levels:
    """Return the rollup levels of a hierarchy: level 0 for the grand total, plus one level per attribute."""
    return {depth: hierarchy[:depth] for depth in range(len(hierarchy) + 1)}


class Grouping:
    """A group-by specification: a list of attributes, or named grouping sets (levels).

    ``calendar`` is whichever of ``MONTH``, ``QUARTER`` or ``YEAR`` is among the attributes, if any.
    Attributes in ``first_of`` are not grouping keys; their minimum per group is returned as ``first_<attribute>``.
    """

    def __init__(
        self, by: Sequence[str] | Levels, first_of: Sequence[str] = ()
    ) -> None:
        self.levels = by if isinstance(by, Mapping) else {}
        grouping_sets = self.levels.values() if self.levels else [by]
        self.attributes = list(
            dict.fromkeys(name for names in grouping_sets for name in names)
        )
        self.first_of = [
            name
            for name in first_of
            if _DIMENSION_KEY_BY_ATTRIBUTE[name]
            in map(_DIMENSION_KEY_BY_ATTRIBUTE.get, self.attributes)
        ]
        self.labels = list(dict.fromkeys([*self.attributes, *self.first_of]))
        periods = [name for name in self.attributes if name in CALENDAR_UNITS]
        if periods and (self.levels or len(periods) > 1):
            raise ValueError(
                "A calendar period cannot be combined with subtotals or with another period"
            )
        self.calendar = periods[0] if periods else None

    @property
    def keys(self) -> list[str]:
        """The columns that identify a group."""
        return ["level", *self.attributes] if self.levels else self.attributes

    def period_of(self, date_column: str) -> str:
        """Return SQL that truncates a date column to the start of its calendar period."""
        return f"trunc({date_column}, '{CALENDAR_UNITS[self.calendar]}')"

    def passes_over(self, df: DataFrame) -> list[Grouping]:
        """Split the levels into groupings that can each be aggregated in one pass over ``df``.

        One pass is enough if ``df`` already has every attribute. Otherwise each hierarchy gets its own pass, so
        a large dimension is joined to aggregates at its own grain, not to every combination with another dimension.
        """
        if not self.levels or set(self.labels) <= set(df.columns):
            return [self]
        levels_by_grain: dict[frozenset[str], dict] = {}
        for name, level in sorted(
            self.levels.items(), key=lambda item: -len(set(item[1]))
        ):
            finest_grain = next(
                (grain for grain in levels_by_grain if grain.issuperset(level)),
                frozenset(level),
            )
            levels_by_grain.setdefault(finest_grain, {})[name] = level
        return [Grouping(levels, self.first_of) for levels in levels_by_grain.values()]

    def first_grain(self, df: DataFrame) -> list[str]:
        """Return the columns to pre-aggregate ``df`` by, or an empty list if that would save no work.

        Pre-aggregating reduces the rows that are joined to dimensions and expanded for each grouping
        set. A dimension that has to be joined anyway is represented by its join key alone.
        """
        available_columns = df.columns
        join_keys = {
            _DIMENSION_KEY_BY_ATTRIBUTE[name]
            for name in self.labels
            if name not in available_columns
        }
        grain = list(
            dict.fromkeys(
                (
                    _DIMENSION_KEY_BY_ATTRIBUTE[name]
                    if _DIMENSION_KEY_BY_ATTRIBUTE.get(name) in join_keys
                    else name
                )
                for name in self.labels
            )
        )
        return grain if self.levels or join_keys else []

    def aggregate(self, df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
        """Aggregate ``df`` at every level, returning the ``keys`` and the named aggregates."""
        agg_exprs = {
            **{f"first_{name}": f"min({name})" for name in self.first_of},
            **agg_exprs,
        }
        if not self.levels:
            return summarize(df, self.attributes, **agg_exprs)
        grouped = df.groupingSets(
            [list(level) for level in self.levels.values()], *self.attributes
        )
        when_clauses = " ".join(
            f"WHEN {self._grouping_id(level)} THEN {name!r}"
            for name, level in self.levels.items()
        )
        return grouped.agg(
            *aliased_columns(
                {**agg_exprs, "level": f"CASE grouping_id() {when_clauses} END"}
            )
        )

    def _grouping_id(self, level: Sequence[str]) -> int:
        """Return the level's ``grouping_id()`` bitmask, with a bit set for each attribute it does not group by."""
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(self.attributes))
            if name not in level
        )
