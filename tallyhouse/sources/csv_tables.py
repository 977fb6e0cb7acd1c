"""Read and write CSV table exports with RFC 4180 quoting, a header row, and text preserved verbatim.

Spark's built-in reader cannot split a file across tasks in multiline mode. This module reads files as
text lines instead, so splits are processed in parallel. A line starts inside a quoted field if and only
if an odd number of quotes precede it, so one count per split lets each task find the record boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.csv_text import split_record, cast_field
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import with_columns, summarize
from tallyhouse.sources.schemas import Entity

_CSV_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which would then be doubled in quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_SPLIT_KEY = ["file", "split"]
# 1 if a line has an odd number of quotes, i.e. it opens or closes a multiline quoted field.
_QUOTE_PARITY = """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""


class MalformedCsvError(ValueError):
    """Raised when a CSV file has an unexpected header or an unclosed quote."""


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a DataFrame to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS).csv(path, header=header)


def read_csv(
    spark: SparkSession, path: str, entity: Entity, line_separator: str = "\n"
) -> DataFrame:
    """Read a CSV file or directory using the entity's schema; empty strings become null.

    A header mismatch raises ``MalformedCsvError``, and a record that violates the schema fails the job
    that reads it. Empty lines and repeated headers are skipped. The line separator is set explicitly
    because auto-detection also rewrites line breaks inside quoted fields.
    """
    is_header = f"""replace(value, '"') = '{",".join(entity.columns)}'"""
    lines_df = spark.read.text(path, lineSep=line_separator).selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        f"{_QUOTE_PARITY} AS toggles",
    )
    records_df = _reassemble_records(
        lines_df, _find_multiline_splits(lines_df, is_header), line_separator
    )
    fields_expr = (
        f"explode(array({split_record('value', bare_returns=True)})) AS fields"
    )
    parsed_df = records_df.where(f"value != '' AND NOT {is_header}").selectExpr(
        "value", fields_expr
    )

    def build_column_expr(index: int, name: str, dtype: str) -> str:
        field = f"get(fields, {index})"
        is_valid = f"size(fields) = {len(entity.columns)} AND ({field} = '' OR {cast_field(field, dtype)} IS NOT NULL)"
        error_expr = f"raise_error('A CSV record does not fit its schema at {name}: ' || left(value, 200))"
        return f"IF({is_valid}, {cast_field(field, dtype)}, {error_expr}) AS {name}"

    return parsed_df.selectExpr(
        *(
            build_column_expr(i, *column)
            for i, column in enumerate(entity.columns.items())
        )
    )


def _find_multiline_splits(lines_df: DataFrame, is_header: str) -> DataFrame | None:
    """Return the splits that contain parts of multiline records, or None if there are none.

    The ``earlier`` column counts the quote toggles in preceding splits of the same file.
    """
    splits_df = summarize(
        lines_df,
        _SPLIT_KEY,
        toggles="sum(toggles)",
        headless=f"min_by(split = 0 AND NOT {is_header}, position)",
    )
    splits_df = materialize_as_table(
        with_columns(
            splits_df,
            earlier="sum(toggles) OVER (PARTITION BY file ORDER BY split) - toggles",
            malformed="headless OR sum(toggles) OVER (PARTITION BY file) % 2 = 1",
        )
    )
    bad_file, toggles = summarize(
        splits_df, malformed="min(IF(malformed, file, NULL))", toggles="sum(toggles)"
    ).first()
    if bad_file:
        raise MalformedCsvError(
            f"{bad_file} does not fit its schema: its header differs or a quote is not closed"
        )
    return (
        splits_df.where("toggles > 0 OR earlier % 2 = 1").select(*_SPLIT_KEY, "earlier")
        if toggles
        else None
    )


def _reassemble_records(
    lines_df: DataFrame, multiline_splits_df: DataFrame | None, line_separator: str
) -> DataFrame:
    """Concatenate lines into complete records. Only lines from multiline splits are shuffled."""
    if multiline_splits_df is None:
        return lines_df.select("value")
    preceding_toggles = "earlier + sum(toggles) OVER (PARTITION BY file, split ORDER BY position) - toggles"
    toggles_df = with_columns(
        lines_df.join(multiline_splits_df, _SPLIT_KEY), before=preceding_toggles
    )
    # All lines from an opening toggle through its closing toggle share the same value of `before DIV 2`.
    record_key = "IF(toggles = 0 AND before % 2 = 0, array(split, position), array(before DIV 2))"
    parts_df = summarize(
        toggles_df,
        ["file", record_key],
        parts="sort_array(collect_list(struct(split, position, value)))",
    )
    reassembled_df = parts_df.selectExpr(
        f"array_join(parts.value, {line_separator!r}) AS value"
    )
    return (
        lines_df.join(multiline_splits_df, _SPLIT_KEY, "left_anti")
        .select("value")
        .union(reassembled_df)
    )
