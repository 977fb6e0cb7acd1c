"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

WHITESPACE = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace; 0 for null input."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains anything other than ASCII whitespace; null for null input."""
    return ltrim(text, lit(WHITESPACE)) != ""


def identity() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null IDs. It sorts by ID, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("text_hash")
    ).alias("identity")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse :func:`pack_row`. Each result column replaces the input column of the same name or is appended."""
    field_names = df.schema["row"].dataType.names
    unpacked_cols = [
        result_cols.get(name.lower(), col("row")[name]).alias(name)
        for name in field_names
    ]
    existing_names = {name.lower() for name in field_names}
    return df.select(
        *unpacked_cols,
        *(
            column.alias(name)
            for name, column in result_cols.items()
            if name not in existing_names
        ),
    )
