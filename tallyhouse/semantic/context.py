"""Filter context: the date range and dimension filters applied to a report."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyhouse.functions.calendar import DateRange
from tallyhouse.warehouse.dimensions import DIMENSIONS
from tallyhouse.warehouse.facts import ORDERS, Fact

ORDER_DATE_ROLES = {"order": "order_date", "promised": "promised_delivery_date"}


class UnknownAttributeError(ValueError):
    """Raised when a filter references an attribute that is not in any dimension."""


@dataclass(frozen=True)
class Selection:
    """Values of a dimension attribute to include or exclude. Strings match exactly; None matches null."""

    attribute: str
    values: tuple[object, ...]
    keep: bool = True

    def __post_init__(self) -> None:
        valid_attributes = [
            name for dimension in DIMENSIONS for name in dimension.attributes
        ]
        if self.attribute not in valid_attributes:
            raise UnknownAttributeError(
                f"There is no attribute {self.attribute!r}; choose from {', '.join(valid_attributes)}"
            )

    def condition(self) -> Column:
        """Return the selection as a null-safe filter predicate."""
        column = col(self.attribute)
        in_values = column.isin([value for value in self.values if value is not None])
        predicate = in_values if self.keep else ~in_values
        include_nulls = (None in self.values) == self.keep
        return (
            predicate | column.isNull()
            if include_nulls
            else predicate & column.isNotNull()
        )


@dataclass(frozen=True)
class FilterContext:
    """A date range and any number of selections, combined with AND.

    A filter applies to a fact only through one of the fact's dimensions. Inventory has no customer,
    salesperson or date dimension, so only product and warehouse selections apply to it. Orders use
    either the ``order`` date or the ``promised`` delivery date.
    """

    dates: DateRange | None = None
    selections: tuple[Selection, ...] = ()
    order_date_role: str = "order"

    def __post_init__(self) -> None:
        if self.order_date_role not in ORDER_DATE_ROLES:
            raise ValueError(
                f"The date role must be one of {', '.join(ORDER_DATE_ROLES)}"
            )

    def only(self, **filters: object) -> FilterContext:
        """Return a copy restricted to the given value or list of values for each attribute."""
        return self._select(filters, keep=True)

    def excluding(self, **filters: object) -> FilterContext:
        """Return a copy that excludes the given value or list of values for each attribute."""
        return self._select(filters, keep=False)

    def during(self, date_range: DateRange | None) -> FilterContext:
        """Return a copy with the given date range; None clears the date filter."""
        return replace(self, dates=date_range)

    def orders_dated_by(self, role: str) -> FilterContext:
        """Return a copy that uses the given date role for orders."""
        return replace(self, order_date_role=role)

    def selections_for(self, fact: Fact) -> tuple[Selection, ...]:
        """Return the selections that apply to a fact table."""
        return tuple(
            selection
            for selection in self.selections
            if selection.attribute in fact.attributes
        )

    def date_column(self, fact: Fact) -> str:
        """Return the name of the date column used to filter and group a fact table."""
        return ORDER_DATE_ROLES[self.order_date_role] if fact is ORDERS else fact.date

    def as_json(self) -> dict[str, object]:
        """Return the filters as a dict that can be stored as JSON alongside their results."""
        return {
            "dates": self.dates and [str(self.dates.first), str(self.dates.last)],
            "order_date_role": self.order_date_role,
            "selections": [
                {
                    "attribute": selection.attribute,
                    "only" if selection.keep else "excluding": list(selection.values),
                }
                for selection in self.selections
            ],
        }

    def _select(self, filters: dict[str, object], keep: bool) -> FilterContext:
        new_selections = (
            Selection(name, _as_tuple(value), keep) for name, value in filters.items()
        )
        return replace(self, selections=(*self.selections, *new_selections))


def _as_tuple(value: object) -> tuple[object, ...]:
    return (
        tuple(value)
        if isinstance(value, Collection) and not isinstance(value, str)
        else (value,)
    )


UNFILTERED = FilterContext()
