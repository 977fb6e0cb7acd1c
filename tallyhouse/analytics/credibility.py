"""Credibility model that predicts a rate by applying per-factor corrections to the overall mean.

Each factor (category, customer, ...) is fitted to the residuals of the preceding factors. The
correction for a factor level is ``residual / (exposure + k)``, which shrinks levels with little
history toward their peer rate. ``k`` is the ratio of within-level to between-level variance,
estimated by the method of moments following Bühlmann and Straub (1970). Factors that explain
no variance are dropped.

Fitting takes one aggregation per factor. The model is stored as tables, so it scales to any
number of customers and products.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import with_columns, lookup_join, summarize
from tallyhouse.sources.store import TableStore


@dataclass(frozen=True)
class RateModel:
    """A fitted credibility model. Corrections are multiplicative if ``relative`` is true, otherwise additive."""

    tables: Mapping[str, DataFrame]
    overall_rate: float
    relative: bool
    factors: Sequence[Mapping[str, Any]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        rate_col: str,
        factors: Mapping[str, str],
        relative: bool,
        store: TableStore,
    ) -> RateModel:
        """Fit and save a model of ``rate_col``. ``factors`` maps names to SQL expressions, ordered coarse to fine."""
        draft = store.draft()
        overall_rate = df.selectExpr(
            f"least(greatest(avg(double({rate_col})), 0D), 1D)"
        ).first()[0]
        selected_factors: list[dict[str, Any]] = []
        for name, level_expr in factors.items():
            partial_model = cls(draft, overall_rate, relative, selected_factors)
            residual = f"(double({rate_col}) - _expected)"
            exposure = partial_model._exposure("_expected")
            level_stats = summarize(
                partial_model.predict(df, "_expected"),
                [f"{_level_key(level_expr)} AS _level"],
                exposure=f"sum({exposure})",
                residual=f"sum({residual})",
                exposure_squares=f"sum({exposure} * {exposure})",
                residual_squares=f"sum({residual} * {residual})",
            )
            draft.replace(name, level_stats)
            if credibility_constant := _estimate_credibility_constant(draft[name]):
                selected_factors.append(
                    {"name": name, "level": level_expr, "damping": credibility_constant}
                )
        version = draft.publish(
            model={
                "overall_rate": overall_rate,
                "relative": relative,
                "factors": selected_factors,
            }
        )
        return cls(version, **version.notes["model"])

    @classmethod
    def load(cls, store: TableStore) -> RateModel:
        """Load the most recently saved model from ``store``."""
        version = store.current()
        return cls(version, **version.notes["model"])

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate as ``output_col``, clamped to [0, 1]. Unseen levels get no correction."""
        df = with_columns(df, **{output_col: f"double({self.overall_rate!r})"})
        for factor in self.factors:
            corrections = self.tables[factor["name"]].selectExpr(
                "_level",
                f"residual / (exposure + double({factor['damping']!r})) AS _correction",
            )
            joined = lookup_join(
                with_columns(df, _level=_level_key(factor["level"])),
                corrections,
                ["_level"],
                "left",
            )
            corrected = f"{output_col} + {self._exposure(output_col)} * coalesce(_correction, 0)"
            df = with_columns(
                joined, **{output_col: f"least(greatest({corrected}, 0D), 1D)"}
            ).drop("_level", "_correction")
        return df

    def _exposure(self, prediction_col: str) -> str:
        return prediction_col if self.relative else "1D"


def _level_key(level_expr: str) -> str:
    """Build a null-safe join key. Nulls compare equal inside an array, so null is treated as a regular level."""
    return f"array(string({level_expr}))"


def _estimate_credibility_constant(level_stats: DataFrame) -> float | None:
    """Estimate a factor's ``k``, or return None if its levels vary no more than expected by chance."""
    between_numerator = "sum((residual * residual - residual_squares) / exposure)"
    within_var, between_var = (
        level_stats.where("exposure > 0")
        .selectExpr(
            "try_divide(sum(residual_squares), sum(exposure))",
            f"try_divide({between_numerator}, sum(exposure - exposure_squares / exposure))",
        )
        .first()
    )
    return (
        within_var / between_var
        if within_var and between_var and between_var > 0
        else None
    )
