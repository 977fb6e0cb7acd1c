"""SQL expressions for exact arithmetic on amounts and quantities.

Stored values are ``decimal(18,4)`` and their totals ``decimal(28,4)``. Only ratios are doubles.
"""

from __future__ import annotations

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
# Reconciliation tolerance between two monetary totals, to allow for rounding to cents.
TOLERANCE = "0.02"

_DECIMAL_SCALE_FACTOR = 10_000
# Percentage differences below this threshold are treated as floating-point noise.
_EPSILON = 1e-11


def cast_amount(value: str) -> str:
    """Cast ``value`` to ``AMOUNT_TYPE``."""
    return f"CAST({value} AS {AMOUNT_TYPE})"


def total(value: str) -> str:
    """Cast ``value`` to ``TOTAL_TYPE``."""
    return f"CAST({value} AS {TOTAL_TYPE})"


def coalesce_zero(value: str) -> str:
    """Cast ``value`` to ``TOTAL_TYPE``, replacing null with 0."""
    return total(f"coalesce({value}, 0)")


def sum_or_zero(value: str, where: str | None = None) -> str:
    """Sum ``value`` over the rows matching ``where``, defaulting to 0 if there are none."""
    return coalesce_zero(
        f"sum({value}) FILTER (WHERE {where})" if where else f"sum({value})"
    )


def round_to_cents(value: str) -> str:
    """Round ``value`` half away from zero to two decimal places."""
    return cast_amount(f"round({value}, 2)")


def ratio(numerator: str, denominator: str, multiplier: int = 1) -> str:
    """Compute ``multiplier * numerator / denominator`` as a double; null if the denominator is zero or null.

    Both operands are scaled to whole numbers first. The division is then the only inexact step, so
    fractions that are mathematically equal, such as 0.1/0.3 and 1/3, give the same double. Adding
    zero normalizes -0.0 to 0.0.
    """
    scaled_numerator = (
        f"rint(double({numerator}) * {_DECIMAL_SCALE_FACTOR * multiplier})"
    )
    scaled_denominator = f"rint(double({denominator}) * {_DECIMAL_SCALE_FACTOR})"
    return f"(try_divide({scaled_numerator}, {scaled_denominator}) + 0D)"


def growth(current: str, prior: str, multiplier: int = 1) -> str:
    """Compute the change from ``prior`` relative to its absolute value; null if ``prior`` is zero or null."""
    return ratio(f"{current} - {prior}", f"abs({prior})", multiplier)


def exceeds(value: str, baseline: str, threshold: float) -> str:
    """Check whether ``value`` exceeds ``baseline`` by strictly more than ``threshold``; false if either is null."""
    return f"coalesce({value} - {baseline} > double({threshold + _EPSILON!r}), false)"


def rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    """Divide and round half away from zero to ``scale`` decimal places. The denominator must be positive.

    Spark reduces a high-precision decimal quotient to six decimal places, and rounding that again can
    be off by one in the last digit. Integer division avoids this double rounding.
    """
    half_units = f"(({numerator}) * {2 * 10**scale}) div ({denominator})"
    return (
        f"(({half_units} + IF({numerator} < 0, -1, 1)) div 2) * {10**-scale:.{scale}f}"
    )
