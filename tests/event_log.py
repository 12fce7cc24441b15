"""Helpers for collecting scan metrics from the Spark event log."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tillscore.session import session_settings

_SCANNED_PATH = re.compile(r"\[(\w+:/[^,\]]*)")


@contextmanager
def rows_scanned(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Log Spark events to a new directory and yield a counter of rows scanned per path, populated on exit."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    row_counts = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    events = [json.loads(line) for line in (folder / "events").read_text().splitlines()]
    path_by_metric_id = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _iter_scans(event["sparkPlanInfo"])
    )
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            for metric in event["Task Info"]["Accumulables"]:
                if metric["ID"] in path_by_metric_id:
                    row_counts[path_by_metric_id[metric["ID"]]] += int(metric["Update"])


def count_rows_for_path(row_counts: Counter, path_substring: str) -> int:
    return sum(count for path, count in row_counts.items() if path_substring in path)


def _iter_scans(node: dict) -> Iterator[tuple[int, str]]:
    if match := _SCANNED_PATH.search(node["metadata"].get("Location", "")):
        yield from (
            (metric["accumulatorId"], match[1])
            for metric in node["metrics"]
            if "output rows" in metric["name"]
        )
    for child in node["children"]:
        yield from _iter_scans(child)
