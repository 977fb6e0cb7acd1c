"""Test helpers for collecting task shuffle and memory metrics from a Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass
class TaskMetrics:
    """Shuffle write totals across all tasks and the highest peak execution memory of any single task."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    peak_memory: int = 0


@contextmanager
def task_metrics(spark: SparkSession, log_dir: Path) -> Iterator[TaskMetrics]:
    """Log Spark events to ``log_dir`` within the context. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = TaskMetrics()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
        spark_context.listenerBus().waitUntilEmpty(120_000)
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text().splitlines():
        if event_metrics := json.loads(line).get("Task Metrics"):
            metrics.shuffled_bytes += event_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.shuffled_rows += event_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.peak_memory = max(
                metrics.peak_memory, event_metrics["Peak Execution Memory"]
            )


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's local input files."""
    return sum(
        Path(uri.removeprefix("file:")).stat().st_size for uri in df.inputFiles()
    )
