"""Collect Spark input and shuffle metrics from an event log scoped to a block of code."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[WorkloadMetrics]:
    """Yield a metrics object that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield (metrics := WorkloadMetrics())
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().split("\n"):
        if '"Event":"SparkListenerTaskEnd"' in line:
            task_metrics = json.loads(line).get("Task Metrics")
            if task_metrics:
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
