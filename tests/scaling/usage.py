"""Collect task input and shuffle metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    scanned_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Measure the Spark tasks run inside the block. The yielded metrics are populated only when it exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    usage = ResourceUsage()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield usage
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
        for metrics in (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ):
            usage.scanned_rows += metrics["Input Metrics"]["Records Read"]
            usage.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            usage.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            rows_read = (
                metrics["Input Metrics"]["Records Read"]
                + metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            usage.most_rows_in_a_task = max(usage.most_rows_in_a_task, rows_read)
