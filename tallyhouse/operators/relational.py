"""Common DataFrame helpers: aggregations, derived columns, unions and skew-safe joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline, lit
from pyspark.sql.types import DecimalType


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from ``name: SQL expression`` pairs."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def summarize(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group ``rows`` and compute named aggregates; without ``by`` the result is exactly one row."""
    return rows.groupBy(*map(expr, by)).agg(*aliased_columns(aggregates))


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    The unions form a balanced tree because Spark reanalyses the entire subplan at each union.
    """
    first_df, *other_dfs = dfs = list(dfs)
    if not other_dfs:
        return first_df
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as check names, without starting Python workers."""
    rows_json = json.dumps(list(rows), default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` only if it is below the broadcast
    threshold. Otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed
    partitions, but only if the join has its own shuffles. AQE skips a join that shares its
    partitioning with an upstream or downstream aggregation. Prepending a hash to the join key
    prevents that reuse, and also speeds up sorting IDs with a long common prefix.

    The join keys must have the same types on both sides.
    """
    right_keys = [f"_matched_{name}" for name in on]
    key_pairs = [
        (f"xxhash64({', '.join(on)})", f"xxhash64({', '.join(right_keys)})"),
        *zip(on, right_keys),
    ]
    join_condition = expr(
        " AND ".join(f"{left} = {right}" for left, right in key_pairs)
    )
    return rows.join(
        lookup_df.withColumnsRenamed(dict(zip(on, right_keys))), join_condition, how
    ).drop(*right_keys)


def filter_to_key_range(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the inclusive range between the minimum and maximum ``key`` in ``rows``.

    The bounds enter the plan as literals, so data skipping can prune older files when keys are sequential.
    """
    min_key, max_key = summarize(
        rows, lowest=f"min({key})", highest=f"max({key})"
    ).first()
    return df.where(col(key).between(min_key, max_key))


def with_scalar_struct(
    rows: DataFrame, single_row_df: DataFrame, output_col: str = "overall"
) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row as a struct, using a scalar subquery."""
    return rows.withColumn(output_col, single_row_df.selectExpr("struct(*)").scalar())


def without_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate on all non-decimal columns. ``rows`` must include the ID that duplicates share.

    Each task drops its local duplicates before the shuffle. Decimal amounts are excluded from the
    grouping key, so Spark can prune those that a query does not use.
    """
    return rows.dropDuplicates(
        [
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, DecimalType)
        ]
    )


def latest_by(
    rows: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key; each task shuffles only its latest row per key."""
    return _one_per_key(rows, key_cols, version_cols, "max_by")


def first_by(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return _one_per_key(rows, key_cols, order_by, "min_by")


def _one_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    columns = rows.columns
    value_cols = ", ".join(name for name in columns if name not in key_cols)
    aggregated_df = summarize(
        rows,
        key_cols,
        _best=f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)}))",
    )
    return aggregated_df.selectExpr(
        *(name if name in key_cols else f"_best.{name}" for name in columns)
    )
