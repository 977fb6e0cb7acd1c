"""Consecutive row numbering and ranking without moving a whole table to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import lookup_join, summarize

# monotonically_increasing_id stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Prepend a bigint row number ``output_col``, starting at ``after + 1`` and ordered by ``order_by``.

    The rows are range-partitioned, sorted and checkpointed, so that a retried task sees the same
    partitions. A row's number is its position in its partition plus the sizes of all preceding
    partitions; only those sizes are collected. Numbering is deterministic if ``order_by`` has
    no ties.
    """
    sorted_df = pin(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _slot")
    )
    partition_id = f"int(shiftright(_slot, {_POSITION_BITS}))"
    position = f"(_slot & {(1 << _POSITION_BITS) - 1}L)"
    num_partitions = sorted_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(summarize(sorted_df, [partition_id], size="count(*)").collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(num_partitions - 1)),
        initial=after + 1,
    )
    # Encode the offsets as one string so they remain a single literal, even with 100,000 partitions.
    offsets_expr = f"CAST(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)"
    return sorted_df.selectExpr(
        f"{offsets_expr}[{partition_id}] + {position} AS {output_col}",
        "* EXCEPT (_slot)",
    )


def dense_ranks(
    df: DataFrame, within: str, id_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Add a dense rank for each ``rank name: measure`` pair, in descending order with nulls last.

    Rows are ranked per ``within`` group and identified by ``id_col``. A window function would sort
    each group in a single task. Instead, the distinct values of all measures are numbered in one
    distributed sort and joined back to the rows.
    """

    def build_measure_struct(measure: str) -> str:
        """Build a struct with a field per measure and only ``measure`` set, so that all types fit one column."""
        return f"struct({', '.join(f'IF({other == measure}, {other}, NULL)' for other in ranks.values())})"

    group_cols = [within, "_measure"]
    measure_structs = ", ".join(map(build_measure_struct, ranks.values()))
    values_df = df.selectExpr(
        within, id_col, f"posexplode(array({measure_structs})) AS (_measure, _value)"
    )
    numbered_df = number_rows(
        values_df.drop(id_col).distinct(), "_number", [*group_cols, desc("_value")]
    )
    rank_lookup_df = lookup_join(
        numbered_df,
        summarize(numbered_df, group_cols, _first="min(_number)"),
        group_cols,
    )
    ranked_df = summarize(
        lookup_join(values_df, rank_lookup_df, [*group_cols, "_value"]),
        [within, id_col],
        **{
            name: f"max(_number - _first + 1) FILTER (WHERE _measure = {index})"
            for index, name in enumerate(ranks)
        },
    )
    return df.join(ranked_df, [within, id_col])


def rank_all(df: DataFrame, by: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Sort all rows in descending order of ``by`` and append a ``rank`` column."""
    return number_rows(df, "rank", [desc(by), *tiebreakers]).selectExpr(
        "* EXCEPT (rank)", "int(rank) AS rank"
    )


def top_rows(
    df: DataFrame,
    n: int,
    by: str,
    tiebreakers: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` rows with the highest ``by``, overall or per ``within`` group, with a ``rank`` column.

    Each task selects its local top rows before the shuffle, so the final ranking sees only
    ``n`` rows per task and group.
    """
    order_by = [desc(by), *tiebreakers]
    if not within:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.select(rank.alias("rank"), "*").where(f"rank <= {n}")
