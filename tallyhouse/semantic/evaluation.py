"""Measure evaluation at any grain and in any filter context, with optional subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import DateRange
from tallyhouse.functions.money import total
from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import (
    constant_rows,
    with_columns,
    summarize,
    union_all,
)
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.grouping import Grouping, Levels
from tallyhouse.semantic.measures import (
    FORMULAS,
    Aggregate,
    Period,
    get_required_aggregates,
)
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.semantic.positions import COGS_LOOKBACK_DAYS, DEMAND_COLUMNS
from tallyhouse.warehouse.facts import FACTS, SNAPSHOT, Fact

Aggregates = Mapping[str, Aggregate]

_TRAILING_COGS_MEASURE = "cogs_ttm"


def evaluate(
    model: SemanticModel,
    measures: Sequence[str],
    by: Sequence[str] | Levels = (),
    context: FilterContext = UNFILTERED,
    keep_empty: bool = False,
    first_of: Sequence[str] = (),
) -> DataFrame:
    """Return the grouping columns followed by ``measures``, one row per group.

    ``by`` lists dimension attributes and may include ``MONTH``, ``QUARTER`` or ``YEAR``. For subtotals
    it maps level names to the attributes of each level; the result then starts with a ``level`` column,
    and attributes that a level does not group by are null. Without ``by`` there is exactly one row.

    A group is included if it has inventory, or sales or orders within the selected dates. ``keep_empty``
    also keeps the grand total, or every selected calendar period, even when it has no rows.
    Each attribute in ``first_of`` must belong to a grouped dimension. It adds ``first_<attribute>`` after
    the grouping columns: the attribute's minimum value within the group, in code point order.

    Each fact table is aggregated separately before the results are combined, which avoids join
    fan-out between facts.
    """
    grouping = Grouping(by, first_of)
    aggregates = get_required_aggregates(measures)
    first_columns = [f"first_{name}" for name in grouping.first_of]
    partial_totals = [
        (
            _aggregate_trailing_cogs(model, grouping, context)
            if list(fact_aggregates) == [_TRAILING_COGS_MEASURE]
            and _can_reuse_sales_activity(aggregates, grouping, context)
            else _aggregate_fact(model, fact, fact_aggregates, grouping, context)
        )
        for fact in FACTS
        if (
            fact_aggregates := {
                name: agg for name, agg in aggregates.items() if agg.fact is fact
            }
        )
    ]
    if keep_empty:
        partial_totals.append(
            _build_required_groups(partial_totals[0], grouping, context)
        )
    totals = partial_totals[0]
    if len(partial_totals) > 1:
        merge_exprs = {name: f"max({name})" for name in ["_present", *aggregates]}
        merge_exprs |= {name: f"min({name})" for name in first_columns}
        totals = summarize(union_all(partial_totals), grouping.keys, **merge_exprs)
    if grouping.calendar:
        totals = _align_periods(totals, aggregates, grouping)
    if grouping.keys:
        totals = totals.where("_present")

    fill_exprs = [
        f"coalesce({name}, 0) AS {name}" if agg.zero_if_empty else name
        for name, agg in aggregates.items()
    ]
    measure_exprs = [f"{FORMULAS.get(name, name)} AS {name}" for name in measures]
    return totals.selectExpr(*grouping.keys, *first_columns, *fill_exprs).selectExpr(
        *grouping.keys, *first_columns, *measure_exprs
    )


def _aggregate_fact(
    model: SemanticModel,
    fact: Fact,
    aggregates: Aggregates,
    grouping: Grouping,
    context: FilterContext,
) -> DataFrame:
    """Aggregate one fact table by group, with a ``_present`` flag on the groups to include in the result."""
    groupable = {*fact.attributes, *fact.own_columns, *fact.dates, grouping.calendar}
    if unsupported := [name for name in grouping.attributes if name not in groupable]:
        raise ValueError(
            f"{', '.join(aggregates)} cannot be grouped by {', '.join(unsupported)}"
        )
    fields = [field for agg in aggregates.values() for field in agg.fields]
    fact_df = model.rows(fact, fields, context.during(None))

    ranges = {
        agg.period: _resolve_date_range(agg.period, model, grouping, context)
        for agg in aggregates.values()
    }
    date_column = context.date_column(fact)
    if all(ranges.values()):
        fact_df = model.star.within(fact, fact_df, date_column, ranges.values())
    period_filters = {
        period: dates.contains(date_column) if dates and len(ranges) > 1 else None
        for period, dates in ranges.items()
    }
    if grouping.calendar:
        fact_df = with_columns(
            fact_df,
            **{
                grouping.calendar: (
                    "date(NULL)"
                    if fact is SNAPSHOT
                    else grouping.period_of(date_column)
                )
            },
        )

    # Inventory has no calendar period. Rows outside the selected dates contribute values but never add result groups.
    present_expr = (
        str(not grouping.calendar)
        if fact is SNAPSHOT
        else period_filters.get(Period.SELECTED, "false")
    )
    agg_exprs = {
        name: agg.sql(period_filters[agg.period]) for name, agg in aggregates.items()
    }
    agg_exprs["_present"] = f"bool_or({present_expr or 'true'})"
    if fact is SNAPSHOT:
        return grouping.aggregate(model.star.label(fact_df, grouping.labels), agg_exprs)

    distinct_exprs = {
        name: agg.value(period_filters[agg.period])
        for name, agg in aggregates.items()
        if not agg.is_additive
    }
    rollup_exprs = {name: agg.rolled_up(name) for name, agg in aggregates.items()} | {
        "_present": "bool_or(_present)"
    }

    def pre_aggregate(grain: Sequence[str]) -> DataFrame:
        """Pre-aggregate to ``grain``, keeping distinct-count values as grouping keys so each level can count them."""
        additive_exprs = {
            name: expr for name, expr in agg_exprs.items() if name not in distinct_exprs
        }
        return summarize(
            fact_df,
            [*grain, *(f"{expr} AS {name}" for name, expr in distinct_exprs.items())],
            **additive_exprs,
        )

    def aggregate_pass(pass_grouping: Grouping) -> DataFrame:
        if grain := pass_grouping.first_grain(fact_df):
            return pass_grouping.aggregate(
                model.star.label(pre_aggregate(grain), pass_grouping.labels),
                rollup_exprs,
            )
        return pass_grouping.aggregate(fact_df, agg_exprs)

    passes = grouping.passes_over(fact_df)
    if len(passes) > 1 and not model.star.CHEAP_TO_REREAD:
        fact_df = pin(pre_aggregate(grouping.first_grain(fact_df)))
        agg_exprs, distinct_exprs = rollup_exprs, {
            name: name for name in distinct_exprs
        }
    return union_all(map(aggregate_pass, passes))


def _can_reuse_sales_activity(
    aggregates: Aggregates, grouping: Grouping, context: FilterContext
) -> bool:
    """Return whether demand columns are already needed and per-position totals support the grouping and filters."""
    uses_demand = any(
        field in DEMAND_COLUMNS for agg in aggregates.values() for field in agg.fields
    )
    supports_grouping = set(grouping.attributes) <= set(SNAPSHOT.attributes)
    return (
        uses_demand
        and supports_grouping
        and context.selections_for(SNAPSHOT) == context.selections
    )


def _aggregate_trailing_cogs(
    model: SemanticModel, grouping: Grouping, context: FilterContext
) -> DataFrame:
    """Aggregate trailing-year COGS by group, reusing the per-position totals computed for inventory demand."""
    cogs_exprs = {
        _TRAILING_COGS_MEASURE: total("sum(trailing_365d_cogs)"),
        "_present": "bool_or(false)",
    }
    return grouping.aggregate(
        model.position_sales(grouping.labels, context), cogs_exprs
    )


def _resolve_date_range(
    period: Period, model: SemanticModel, grouping: Grouping, context: FilterContext
) -> DateRange | None:
    """Return the date range for a period, or None if it is unbounded."""
    match period:
        case Period.SELECTED:
            return context.dates
        case Period.SELECTED_A_YEAR_EARLIER:
            if not (context.dates or grouping.calendar):
                raise ValueError(
                    "A comparison with the prior year needs a date range or a calendar period to group by"
                )
            return context.dates and context.dates.prior_year()
        case Period.YEAR_TO_LATEST_SALE:
            return DateRange.trailing_year(model.latest_sales_date)
        case Period.YEAR_BEFORE_THAT:
            return DateRange.trailing_year(model.latest_sales_date, years_back=1)
        case Period.YEAR_TO_SNAPSHOT:
            return DateRange.trailing_days(
                COGS_LOOKBACK_DAYS, model.latest_snapshot_date
            )
        case Period.AT_SNAPSHOT:
            return None


def _build_required_groups(
    template_df: DataFrame, grouping: Grouping, context: FilterContext
) -> DataFrame:
    """Build placeholder rows for the groups that must be included even when empty."""
    spark = template_df.sparkSession
    if grouping.levels:
        total_rows = (
            {"level": name} for name, level in grouping.levels.items() if not level
        )
        groups = constant_rows(
            spark, total_rows, f"level {dict(template_df.dtypes)['level']}"
        )
    elif grouping.attributes == [grouping.calendar] and context.dates:
        months = constant_rows(
            spark, ({"day": day} for day in context.dates.month_starts()), "day date"
        )
        groups = months.selectExpr(
            f"{grouping.period_of('day')} AS {grouping.calendar}"
        )
    else:
        raise ValueError(
            "keep_empty needs subtotals, or a date range grouped by a calendar period alone"
        )
    return with_columns(groups, _present="true")


def _align_periods(
    totals: DataFrame, aggregates: Aggregates, grouping: Grouping
) -> DataFrame:
    """Shift prior-year totals to their comparison period and repeat period-independent totals in every period.

    Each window partition holds one row per calendar period, regardless of fact table size.
    """
    period_column = grouping.calendar
    dtypes = dict(totals.dtypes)
    partition_columns = [name for name in grouping.attributes if name != period_column]
    yoy_window = f"PARTITION BY {', '.join([*partition_columns, f'month({period_column})'])} ORDER BY year({period_column})"
    all_periods_window = (
        f"PARTITION BY {', '.join(partition_columns)}" if partition_columns else ""
    )
    aligned_exprs = {}
    for name, agg in aggregates.items():
        if agg.period is Period.SELECTED_A_YEAR_EARLIER:
            aligned_exprs[name] = (
                f"max({name}) OVER ({yoy_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
            )
        elif agg.period is not Period.SELECTED:
            aligned_exprs[name] = (
                f"CAST(sum({name}) OVER ({all_periods_window}) AS {dtypes[name]})"
            )
    return with_columns(totals, **aligned_exprs)
