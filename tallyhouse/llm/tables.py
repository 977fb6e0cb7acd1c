"""Read the corpus tables: ``documents``, ``benchmark`` and ``pages``, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a directory on any file system accessible to Spark."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
