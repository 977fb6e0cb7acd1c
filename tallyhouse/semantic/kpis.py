"""The governed KPIs as DataFrames: reference values, filtered values, display formatting and lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import constant_rows, summarize, union_all
from tallyhouse.semantic.catalog import DISPLAY_FOLDERS, EXECUTIVE_KPI_IDS, KPIS, Kpi
from tallyhouse.semantic.context import UNFILTERED, FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.measures import Period, get_required_aggregates
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.warehouse.dimensions import DIMENSIONS
from tallyhouse.warehouse.facts import ORDERS, SALES, SNAPSHOT

# Maps each published table that KPIs read to its underlying fact.
_SOURCE_TABLES = {
    SALES.table: SALES,
    ORDERS.table: ORDERS,
    "inventory_position": SNAPSHOT,
}


def kpi_reference(
    model: SemanticModel, kpis: Iterable[Kpi] = KPIS.values()
) -> DataFrame:
    """Compute KPI reference values over all loaded data as ``kpi_id``, ``numeric_value`` and ``reference_scope``.

    Rates are percentages.
    """
    kpis = list(kpis)
    stack_args = ", ".join(
        f"'{kpi.id}', double({kpi.overall_measure}), '{kpi.scope}'" for kpi in kpis
    )
    measures_df = evaluate(model, [kpi.overall_measure for kpi in kpis])
    return measures_df.selectExpr(
        f"stack({len(kpis)}, {stack_args}) AS (kpi_id, numeric_value, reference_scope)"
    )


def evaluate_kpis(
    model: SemanticModel,
    context: FilterContext = UNFILTERED,
    kpi_ids: Iterable[str] = KPIS,
) -> DataFrame:
    """Evaluate KPIs in a report's filter context as ``kpi_id`` and ``numeric_value``. Rates are fractions."""
    measures = {kpi_id: KPIS[kpi_id].filtered_measure for kpi_id in kpi_ids}
    stack_args = ", ".join(
        f"'{kpi_id}', double({measure})" for kpi_id, measure in measures.items()
    )
    measures_df = evaluate(
        model, list(measures.values()), context=model.with_default_period(context)
    )
    return measures_df.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (kpi_id, numeric_value)"
    )


def filter_executive_kpis(kpi_df: DataFrame) -> DataFrame:
    """Filter KPI rows to the executive KPIs."""
    return kpi_df.where(f"kpi_id IN ({', '.join(map(repr, EXECUTIVE_KPI_IDS))})")


def pivot_kpis(kpi_df: DataFrame, kpi_ids: Sequence[str]) -> DataFrame:
    """Pivot KPI rows into exactly one row with a column per KPI."""
    return summarize(
        kpi_df,
        **{
            kpi_id: f"max(numeric_value) FILTER (WHERE kpi_id = '{kpi_id}')"
            for kpi_id in kpi_ids
        },
    )


def format_kpis(kpi_df: DataFrame) -> DataFrame:
    """Return the display folder, format string and display text for each KPI reference value."""

    def build_case_expr(get_expr: Callable[[Kpi], str]) -> str:
        return (
            "CASE kpi_id "
            + " ".join(f"WHEN '{kpi.id}' THEN {get_expr(kpi)}" for kpi in KPIS.values())
            + " END"
        )

    return kpi_df.selectExpr(
        "kpi_id",
        f"{build_case_expr(lambda kpi: repr(DISPLAY_FOLDERS[kpi.domain]))} AS display_folder",
        f"{build_case_expr(lambda kpi: repr(kpi.format.pattern))} AS format_string",
        f"{build_case_expr(lambda kpi: kpi.format.render('numeric_value'))} AS display_text",
    )


def build_kpi_lineage(model: SemanticModel) -> DataFrame:
    """Build the lineage catalog: one row per KPI, source table and field, with a data profile of that field.

    Lineage comes from the measure definitions, so it cannot drift from what is computed. The profile
    exposes data quality issues: sales without costs appear in ``zero_rows``, and a stale feed has an old
    ``last_date``. Booleans are cast to 0 and 1; keys and strings get only row counts and dates.
    """
    lineage_rows = [row for kpi in KPIS.values() for row in _get_lineage_rows(kpi)]
    profiles_df = union_all(
        _profile_fields(
            model,
            table,
            sorted(
                {
                    row["source_field"]
                    for row in lineage_rows
                    if row["source_table"] == table
                }
            ),
        )
        for table in _SOURCE_TABLES
    )
    schema = """kpi_id string, kpi_name string, domain string, format_string string, reference_scope string,
        meaning string, dimensions array<string>, source_table string, source_field string"""
    catalog_df = constant_rows(profiles_df.sparkSession, lineage_rows, schema)
    joined_df = catalog_df.join(profiles_df, ["source_table", "source_field"])
    return joined_df.selectExpr(*catalog_df.columns, *profiles_df.columns[2:])


def _get_lineage_rows(kpi: Kpi) -> list[dict[str, object]]:
    aggregates = get_required_aggregates(
        [kpi.overall_measure, kpi.filtered_measure]
    ).values()
    source_fields = {
        (table, field)
        for table, fact in _SOURCE_TABLES.items()
        for agg in aggregates
        if agg.fact is fact
        for field in (
            *agg.fields,
            *(
                []
                if agg.period in (Period.SELECTED, Period.AT_SNAPSHOT)
                else ["date_key"]
            ),
        )
    }
    dimensions = [
        dim.name
        for dim in DIMENSIONS
        if all(dim in agg.fact.dimensions for agg in aggregates)
    ]
    supports_date_filter = all(agg.fact is not SNAPSHOT for agg in aggregates)
    kpi_metadata = {
        "kpi_id": kpi.id,
        "kpi_name": kpi.name,
        "domain": kpi.domain,
        "format_string": kpi.format.pattern,
        "reference_scope": kpi.scope,
        "meaning": kpi.meaning,
        "dimensions": ["date", *dimensions] if supports_date_filter else dimensions,
    }
    return [
        {**kpi_metadata, "source_table": table, "source_field": field}
        for table, field in sorted(source_fields)
    ]


def _profile_fields(model: SemanticModel, table: str, fields: list[str]) -> DataFrame:
    """Profile ``fields`` in one pass, returning one row each. Date ranges exclude rows where the field is zero."""
    fact = _SOURCE_TABLES[table]
    fact_df = model.rows(fact, fields)
    has_numeric_stats = {
        name: dtype.startswith(("decimal", "boolean")) for name, dtype in fact_df.dtypes
    }

    def build_profile_expr(field: str) -> str:
        value_expr = f"double({field if has_numeric_stats[field] else 'NULL'})"
        date_expr = f"IF({value_expr} = 0, NULL, {fact.date})"
        return f"""named_struct(
            'source_table', '{table}', 'source_field', '{field}', 'source_rows', count(*),
            'zero_rows', count_if({value_expr} = 0), 'negative_rows', count_if({value_expr} < 0),
            'minimum', min({value_expr}), 'maximum', max({value_expr}), 'first_date', min({date_expr}), 'last_date', max({date_expr}))"""

    return summarize(
        fact_df, profiles=f"array({', '.join(map(build_profile_expr, fields))})"
    ).selectExpr("inline(profiles)")
