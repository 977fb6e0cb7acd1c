"""Strict parsing of individual CSV records stored in a string column.

Spark's ``from_csv`` repairs malformed quoting and trims numbers, which hides bad records that a
load should quarantine. These expressions follow RFC 4180 strictly instead. The regex quantifiers
are possessive, so matching takes linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

# The ERP's text format for each data type.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "decimal": r"-?[0-9]++(?:\.[0-9]{1,4})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"True|False",
}


def split_record(record: str, bare_returns: bool = False) -> str:
    """Return SQL that splits ``record`` into an array of unquoted fields; null unless it is exactly one valid record.

    ``bare_returns`` allows unquoted carriage returns, which writers with LF line endings may emit.
    """
    line_breaks = [r"\n"] if bare_returns else [r"\n", r"\r"]
    field_pattern = f'(?:{_QUOTED_FIELD}|[^",{"".join(line_breaks)}]*+)'
    has_special_chars = " OR ".join(
        f"contains({record}, '{char}')" for char in ['"', *line_breaks]
    )
    raw_fields = f"regexp_extract_all(concat({record}, ','), r'({field_pattern}),', 1)"
    unquote_expr = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return rf"""CASE
        WHEN NOT ({has_special_chars}) THEN split({record}, ',')
        WHEN {record} RLIKE r'\A{field_pattern}(?:,{field_pattern})*+\z' THEN transform({raw_fields}, f -> {unquote_expr})
    END"""


def cast_field(field: str, sql_type: str) -> str:
    """Return SQL that casts a field to ``sql_type``; null if the field is empty or the cast fails."""
    return f"try_cast(nullif({field}, '') AS {sql_type})"


def is_invalid_value(field: str, sql_type: str) -> str:
    """Return a SQL predicate that checks whether a non-empty field is malformed or out of range for its type."""
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    return rf"({field} != '' AND (NOT {field} RLIKE r'\A(?:{pattern})\z' OR try_cast({field} AS {sql_type}) IS NULL))"
