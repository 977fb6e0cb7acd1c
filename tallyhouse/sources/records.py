"""Parse, validate and deduplicate raw CSV records (``export_record``) and convert them to typed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.csv_text import is_invalid_value, split_record, cast_field
from tallyhouse.operators.relational import latest_by, lookup_join
from tallyhouse.sources.schemas import RECORD_ENTITIES, Entity

# Ordering columns for records with the same key; the highest values identify the latest record.
VERSION_COLUMNS = ("exported_at", "record_id")
_DEDUP_KEY = ("entity", "record_key")


def parse_records(
    records_df: DataFrame, entities: Collection[str] | None = None
) -> DataFrame:
    """Parse each record into ``fields``, adding a ``fault`` code if it is invalid or a ``record_key`` if valid.

    ``fault`` is the first failed check among ``unknown_entity``, ``malformed``, ``missing_value`` and
    ``bad_value``. If ``entities`` is given, only records of those entities are read.
    """
    if entities is not None:
        records_df = records_df.where(f"entity IN ({', '.join(map(repr, entities))})")
    # Exploding a one-element array evaluates the expression once. With a plain projection, the optimizer
    # would inline the parsing into every downstream filter, once for each field that is checked.
    fields_df = records_df.selectExpr(
        "*", f"explode(array({split_record('record_text')})) AS fields"
    )
    validated_df = fields_df.selectExpr(
        "*",
        f"explode(array({_build_validation_expr(entities or RECORD_ENTITIES)})) AS fault",
    )
    return validated_df.selectExpr(
        "*", "IF(fault IS NULL, fields[0], NULL) AS record_key"
    )


def classify_records(parsed_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Assign each distinct record a status: its ``fault`` code, ``loaded`` if in ``latest_df``, or ``superseded``."""
    records_df = parsed_df.selectExpr("record_id", *_DEDUP_KEY, "fault").distinct()
    latest_ids_df = latest_df.selectExpr(*_DEDUP_KEY, "record_id AS newest_id")
    return lookup_join(records_df, latest_ids_df, _DEDUP_KEY, "left").selectExpr(
        "record_id",
        "entity",
        "coalesce(fault, IF(record_id = newest_id, 'loaded', 'superseded')) AS status",
        "record_key",
    )


def get_latest_records(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each entity and key."""
    return latest_by(
        parsed_df.where("fault IS NULL").selectExpr(
            *_DEDUP_KEY, *VERSION_COLUMNS, "fields"
        ),
        _DEDUP_KEY,
        VERSION_COLUMNS,
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their raw text for manual correction."""
    invalid_df = parsed_df.where("fault IS NOT NULL")
    return invalid_df.selectExpr(
        "record_id", "entity", "exported_at", "record_text", "fault AS status"
    ).distinct()


def extract_typed_rows(
    latest_df: DataFrame, entity_name: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast one entity's record fields to typed columns, followed by ``extra_columns`` from the input."""
    field_exprs = [
        f"{cast_field(f'get(fields, {index})', dtype)} AS {column}"
        for index, (column, dtype) in enumerate(
            RECORD_ENTITIES[entity_name].columns.items()
        )
    ]
    return latest_df.where(f"entity = '{entity_name}'").selectExpr(
        *field_exprs, *extra_columns
    )


def load_entity(
    records_df: DataFrame, entity_name: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the latest typed rows of one entity from the raw records."""
    return extract_typed_rows(
        get_latest_records(parse_records(records_df, [entity_name])),
        entity_name,
        extra_columns,
    )


def _build_validation_expr(entity_names: Collection[str]) -> str:
    """Build a SQL expression that returns a record's first validation error, or null if it is valid.

    Each check appears once and runs over an entity-specific array of field positions. Repeating it
    for every field would generate a method too large for the JVM to compile.
    """
    schemas = {name: RECORD_ENTITIES[name] for name in entity_names}

    def build_entity_case(get_value: Callable[[Entity], object]) -> str:
        return f"CASE entity {' '.join(f'WHEN {name!r} THEN {get_value(schema)}' for name, schema in schemas.items())} END"

    def any_field_matches(
        get_columns: Callable[[Entity], list[str]], predicate: str
    ) -> str:
        positions = build_entity_case(
            lambda schema: f"array({', '.join(str(schema.position(name)) for name in get_columns(schema))})"
        )
        return f"exists({positions}, i -> {predicate})"

    def any_field_invalid(dtype: str) -> str:
        return any_field_matches(
            lambda schema: schema.columns_of_type(dtype),
            is_invalid_value("fields[i]", dtype),
        )

    dtypes = sorted(
        {dtype for schema in schemas.values() for dtype in schema.columns.values()}
        - {"string"}
    )
    field_count = build_entity_case(lambda schema: len(schema.columns))
    return f"""CASE
        WHEN {field_count} IS NULL THEN 'unknown_entity'
        WHEN fields IS NULL OR size(fields) != {field_count} THEN 'malformed'
        WHEN {any_field_matches(lambda schema: schema.required, "fields[i] = ''")} THEN 'missing_value'
        WHEN {" OR ".join(map(any_field_invalid, dtypes))} THEN 'bad_value'
    END"""
