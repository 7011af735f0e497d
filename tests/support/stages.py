"""Collect per-task read and write metrics from a temporary Spark event log."""

import json
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path


def shuffle_rows_per_task(spark, folder: Path):
    """Return a ``task_figures`` context manager that captures the number of shuffle records each task reads."""
    return task_figures(spark, folder, "Shuffle Read Metrics", "Total Records Read")


def _broadcast_counters(plan: dict):
    if plan["nodeName"] == "BroadcastExchange":
        yield from (
            metric["accumulatorId"]
            for metric in plan["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in plan["children"]:
        yield from _broadcast_counters(child)


@contextmanager
def broadcast_rows(spark, folder: Path):
    """Yield a list that is populated on exit with the row count of each table broadcast inside the block."""
    row_counts = []
    accumulator_ids = set()
    accumulator_values = {}
    with shuffle_rows_per_task(spark, folder):
        yield row_counts
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            accumulator_ids.update(_broadcast_counters(event["sparkPlanInfo"]))
        accumulator_values.update(event.get("accumUpdates", []))
    row_counts.extend(
        accumulator_values[acc_id]
        for acc_id in accumulator_ids & accumulator_values.keys()
    )


@contextmanager
def task_figures(spark, folder: Path, group: str, figure: str):
    """Yield a dict that is populated on exit with one metric's per-task values for each stage run inside the block."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics_by_stage = defaultdict(list)
    folder.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics_by_stage
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if "Task Metrics" in event:
            metrics_by_stage[event["Stage ID"]].append(
                event["Task Metrics"][group][figure]
            )
