"""Inspect executed plans through the Spark event log, including writes and streaming queries."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_ROW_METRICS = {"read": "Records Read", "shuffled": "Shuffle Records Written"}


@contextmanager
def recorded_steps(spark: SparkSession, folder: Path) -> Iterator[set[str]]:
    """Log events to ``folder`` and, on exit, fill the yielded set with all plan node names."""
    node_names: set[str] = set()
    with _capture_event_log(spark, folder):
        yield node_names
    node_names.update(_search_event_log(folder, r'"nodeName":"(\w+)'))


@contextmanager
def counted_rows(spark: SparkSession, folder: Path) -> Iterator[dict[str, int]]:
    """Log events to ``folder`` and yield ``read`` and ``shuffled`` row counts, filled on exit."""
    row_counts: dict[str, int] = {}
    with _capture_event_log(spark, folder):
        yield row_counts
    for name, metric in _ROW_METRICS.items():
        row_counts[name] = sum(
            map(int, _search_event_log(folder, rf'"{metric}":(\d+)'))
        )


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    folder.mkdir(exist_ok=True)
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener_args = "plans", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()


def _search_event_log(folder: Path, pattern: str) -> Iterator[str]:
    for file in folder.rglob("events_*"):
        yield from re.findall(pattern, file.read_text(errors="replace"))
