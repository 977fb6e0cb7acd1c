"""KPI cards precomputed for every single-value selection in a page's slicers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.semantic.context import FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.model import SemanticModel

# Maps each drop-down slicer on the sales pages to its dimension attribute.
SLICERS = {
    "customer_group": "customer_group",
    "category": "category_name",
    "warehouse": "warehouse_name",
    "salesperson": "salesperson_name",
}


def build_cards_by_selection(
    model: SemanticModel,
    measures: Sequence[str],
    context: FilterContext,
    slicers: Mapping[str, str] = SLICERS,
) -> DataFrame:
    """Return one row per ``slicer`` and ``selection``, always including a grand total row with slicer ``all``."""
    context = model.with_default_period(context)
    if not slicers:
        return evaluate(model, measures, (), context).selectExpr(
            "'all' AS slicer", "string(NULL) AS selection", "*"
        )
    levels = {
        **{slicer: (attribute,) for slicer, attribute in slicers.items()},
        "all": (),
    }
    cards = evaluate(model, measures, levels, context, keep_empty=True)
    return cards.selectExpr(
        "level AS slicer",
        f"coalesce({', '.join(slicers.values())}) AS selection",
        *measures,
    )
