"""Collect Spark scan metrics from an event log recorded during a ``with`` block."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


class ScanMetrics:
    """File scan metrics aggregated over all queries in a recorded block."""

    def __init__(self):
        self._scans: dict[int, tuple[str, str]] = {}
        self._totals = Counter()

    def rows(self, table: str) -> int:
        """Return the number of rows scanned from a table, after Parquet data skipping but before any filter."""
        return self._total(table, "number of output rows")

    def files(self, table: str) -> int:
        return self._total(table, "number of files read")

    def add(self, event: dict) -> None:
        self._totals.update(dict(event.get("accumUpdates", ())))
        for update in event.get("Task Info", {}).get("Accumulables", ()):
            if update.get("Metadata") == "sql":
                self._totals[update["ID"]] += int(update["Update"])
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes.extend(node["children"])
            if "Location" in node["metadata"]:
                self._scans |= {
                    m["accumulatorId"]: (node["metadata"]["Location"], m["name"])
                    for m in node["metrics"]
                }

    def _total(self, table: str, metric: str) -> int:
        return sum(
            self._totals[acc_id]
            for acc_id, (path, name) in self._scans.items()
            if f"/{table}" in path and name == metric
        )


@contextmanager
def recorded(spark: SparkSession, parent: Path) -> Iterator[ScanMetrics]:
    """Yield scan metrics for the enclosed block. They are populated only after the block exits."""
    log_dir = Path(mkdtemp(dir=parent))
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ScanMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "reads",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "reads").read_text().splitlines():
        metrics.add(json.loads(line))
