"""Helpers for comparing results."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tallyhouse import crosscheck
from tallyhouse.sources.schemas import SOURCE_TABLES

# Lower the thresholds so Spark treats the sample data like a cluster-scale table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``queries`` module that reads an ERP export, keyed by name."""
    packages = sorted(
        {
            path.parent.name
            for path in Path(crosscheck.__file__).parent.glob("*/queries.py")
        }
        - {"llm"}
    )
    modules = [import_module(f"tallyhouse.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns of a small DataFrame into a dictionary."""
    return dict(df.select(key_column, value_column).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's current physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@contextmanager
def watching_stored_frames(callback: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``callback`` on each DataFrame checkpointed or written to Parquet, since the final plan omits its lineage."""
    original_checkpoint = ClassicDataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_with_callback(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        callback(df)
        return checkpointed_df

    def write_with_callback(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        original_parquet(writer, path, **options)
        callback(writer._df)

    with patch.object(ClassicDataFrame, "checkpoint", checkpoint_with_callback):
        with patch.object(DataFrameWriter, "parquet", write_with_callback):
            yield


def assert_expected_schema(query_name: str, dtypes: Sequence[tuple[str, str]]) -> None:
    """A query that ``result_columns.txt`` lists has exactly those columns and types."""
    actual_schema = ", ".join(map(" ".join, dtypes))
    assert actual_schema == _load_expected_schemas().get(query_name, actual_schema)


def run_reference_query(
    query_name: str, export_dir: str
) -> tuple[list[str], list[tuple]]:
    """Run the library's reference SQL for the named query and return its column names and rows."""
    return run_sql(crosscheck.load_duckdb_sql(query_name), export_dir)


def run_sql(sql: str, export_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``export_dir`` and return the column names and rows."""
    connection = duckdb.connect(config={"threads": 2})
    for table in SOURCE_TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{export_dir}/{table}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query_name: str, export_dir: str) -> None:
    """Assert that a DataFrame matches the reference query, checking column order but ignoring row order."""
    columns, expected = run_reference_query(query_name, export_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a small tolerance and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def _load_expected_schemas() -> dict[str, str]:
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    return dict(line.split(": ") for line in lines if not line.startswith("#"))


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: tuple) -> list:
    def to_comparable(value: object) -> tuple:
        if isinstance(value, int | float | Decimal):
            return 1, round(float(value), 6)
        return (0, 0) if value is None else (2, str(value))

    return list(map(to_comparable, row))
