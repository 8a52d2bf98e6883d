"""Collect input and shuffle metrics for a block of code from a Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Row counts for task input (from files or caches) and shuffle writes."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Aggregate metrics for all tasks that finish inside the block. The result is populated on exit."""
    totals = TaskMetrics()
    with TemporaryDirectory() as folder:
        with _event_log(spark, Path(folder)):
            yield totals
        for line in Path(folder, "events").read_text().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                totals.rows_read += metrics["Input Metrics"]["Records Read"]
                totals.rows_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]


@contextmanager
def _event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
