"""Conditional formatting computed as columns, so that every client highlights the same cells.

Each row is compared within its peer group: the rows at the same ``level`` of a matrix, or all rows of a flat table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import with_columns, lookup_join, summarize

# Highlight values in the worst 25% of the peer group's min-max range.
ALERT_RANGE_FRACTION = 0.25


@dataclass(frozen=True)
class FormattingRule:
    """A SQL formatting expression over one measure and its peer group's ``_lowest`` and ``_highest`` values."""

    measure: str
    sql: str


def diverging_sign(measure: str) -> FormattingRule:
    """Build a rule that returns the sign of the measure: -1, 0 or 1."""
    return FormattingRule(measure, f"int(sign({measure}))")


def heatmap_scale(measure: str) -> FormattingRule:
    """Build a rule that min-max scales the measure to [0, 1] per peer group; null if all values are equal."""
    min_value = f"_lowest.{measure}"
    max_value = f"_highest.{measure}"
    return FormattingRule(
        measure,
        f"try_divide(double({measure} - {min_value}), double({max_value} - {min_value}))",
    )


def highlight_low(measure: str) -> FormattingRule:
    """Build a rule that flags values near the peer group's minimum."""
    return FormattingRule(
        measure,
        f"coalesce({heatmap_scale(measure).sql} <= {ALERT_RANGE_FRACTION}, false)",
    )


def highlight_high(measure: str) -> FormattingRule:
    """Build a rule that flags values near the peer group's maximum."""
    return FormattingRule(
        measure,
        f"coalesce({heatmap_scale(measure).sql} >= {1 - ALERT_RANGE_FRACTION}, false)",
    )


def highlight_nonzero(measure: str) -> FormattingRule:
    """Build a rule that flags non-null, nonzero values."""
    return FormattingRule(measure, f"coalesce({measure} != 0, false)")


def add_highlight_columns(df: DataFrame, /, **rules: FormattingRule) -> DataFrame:
    """Add one column per rule. Peer group bounds use an aggregate and join instead of a window function."""
    df = pin(with_columns(df, _peers="level" if "level" in df.columns else "0"))
    measures = dict.fromkeys(rule.measure for rule in rules.values())
    bounds = summarize(
        df,
        ["_peers"],
        _lowest=f"struct({', '.join(f'min({name}) AS {name}' for name in measures)})",
        _highest=f"struct({', '.join(f'max({name}) AS {name}' for name in measures)})",
    )
    formatted = with_columns(
        lookup_join(df, bounds, ["_peers"]),
        **{name: rule.sql for name, rule in rules.items()},
    )
    return formatted.drop("_peers", "_lowest", "_highest")
