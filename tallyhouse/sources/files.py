"""I/O for small metadata files (reports, export and version manifests) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write((json.dumps(document, indent=2, default=str) + "\n").encode())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically; raise ``FileExistsError`` if it already exists."""
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    commit_path(spark, temp_path, path)


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or directory to its final path; raise ``FileExistsError`` if that path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
