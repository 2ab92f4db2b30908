"""Capture query plans and task metrics for a block of code from the Spark event log."""

import contextlib
import json
from collections import defaultdict
from pathlib import Path


class ExecutionMetrics:
    """Executed query plans, per-task shuffle record counts by stage, and shuffle bytes written."""

    def __init__(self):
        self.plans = {}
        self.stages = defaultdict(list)
        self.shuffled_bytes = 0

    def add(self, event):
        if plan := event.get("sparkPlanInfo"):
            self.plans[event["executionId"]] = plan
        elif metrics := event.get("Task Metrics"):
            records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            records_written = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            if records_read:
                self.stages[event["Stage ID"]].append(
                    max(records_read, records_written)
                )

    def nodes(self, prefix):
        """Yield the plan nodes whose name starts with `prefix`."""
        stack = list(self.plans.values())
        while stack:
            stack += (node := stack.pop())["children"]
            if node["nodeName"].startswith(prefix):
                yield node

    def scans(self, table, column=""):
        """Count the Parquet scans of `table`, optionally only those that read `column`."""
        scans = (node["metadata"] for node in self.nodes("Scan parquet"))
        return sum(
            f"/{table}." in s["Location"] and column in s["ReadSchema"] for s in scans
        )

    def feeds(self, table, prefix):
        """Return whether `table` is scanned under a plan node whose name starts with `prefix`."""
        return any(f"/{table}." in json.dumps(node) for node in self.nodes(prefix))

    def largest_task(self):
        """Return the maximum number of shuffle records read or written by a post-shuffle task."""
        return max(map(max, self.stages.values()))


@contextlib.contextmanager
def recorded(spark):
    """Yield an `ExecutionMetrics` instance that is populated when the block exits."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = ExecutionMetrics()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            metrics.add(json.loads(line))
