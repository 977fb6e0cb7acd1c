"""Materialize DataFrames and run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_scratch_path, get_shared_folder

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream reads can prune columns and partitions."""
    path = new_scratch_path(rows.sparkSession, "pinned")
    rows.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def materialize_all(
    spark: SparkSession, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Checkpoint several DataFrames concurrently."""
    return run_concurrently(spark, {name: partial(pin, df) for name, df in dfs.items()})


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently so that small jobs can use capacity left idle by large ones.

    Each action inherits the caller's job group and scheduler pool, and its name is used as the Spark
    job description. The first failure is raised after all actions have finished.
    """

    def run_action(name: str) -> T:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        spark.sparkContext.setJobDescription(name)
        return actions[name]()

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_action), name)
            for name in actions
        }
    return {name: future.result() for name, future in futures.items()}
