"""Capture the Spark event log for a block of code and read execution metrics from it."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    def __init__(self):
        self.events: list[dict] = []

    def shuffled_rows(self) -> list[int]:
        """Return the number of shuffle records written by each task."""
        task_metrics = (
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        )
        return [
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ]

    def broadcast_rows(self, column: str) -> list[int]:
        """Return the row count of each broadcast exchange whose plan references `column`."""
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        accumulator_ids = set()
        for node in nodes:
            nodes += node["children"]
            if node["nodeName"] == "BroadcastExchange" and f"{column}#" in json.dumps(
                node
            ):
                row_metrics = (
                    m for m in node["metrics"] if m["name"] == "number of output rows"
                )
                accumulator_ids.add(next(row_metrics)["accumulatorId"])
        updates = (
            update for event in self.events for update in event.get("accumUpdates", [])
        )
        return [
            value
            for accumulator_id, value in updates
            if accumulator_id in accumulator_ids
        ]


@contextmanager
def logged(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    """Record Spark events to `folder`. The yielded log is populated only after the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    event_log = EventLog()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield event_log
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    event_log.events += map(json.loads, (folder / "events").read_text().splitlines())
