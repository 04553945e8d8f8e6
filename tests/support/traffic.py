"""Spark read, shuffle and write metrics, collected from the session's event log or its tasks."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark import AccumulatorParam


@dataclass
class ExecutionMetrics:
    tasks: list = field(default_factory=list)
    plans: dict = field(default_factory=dict)

    def total(self, group, metric):
        return sum(task[group][metric] for task in self.tasks)

    @property
    def rows_shuffled(self):
        return self.total("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def bytes_shuffled(self):
        return self.total("Shuffle Write Metrics", "Shuffle Bytes Written")

    @property
    def bytes_collected(self):
        """Bytes returned to the driver, excluding a 16 kB allowance for each task's own metrics."""
        return sum(max(task["Result Size"] - 16_000, 0) for task in self.tasks)

    @property
    def rows_written(self):
        return self.total("Output Metrics", "Records Written")

    def scans(self, path):
        """Count the scans of files whose path contains ``path``, excluding metadata-only file listings."""

        def count_scans(node):
            children = (
                ()
                if node["nodeName"] in ("ReusedExchange", "InMemoryTableScan")
                else node["children"]
            )
            is_listing = "modificationTime" in node["metadata"].get("ReadSchema", "")
            return (
                path in node["metadata"].get("Location", "") and not is_listing
            ) + sum(map(count_scans, children))

        return sum(map(count_scans, self.plans.values()))


class _MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, acc, value):
        return max(acc, value)


@contextmanager
def largest_input(spark, module, name):
    """Yield an accumulator with the byte size of the largest Arrow table or batch passed to a function in a task."""
    original_fn = getattr(module, name)
    max_bytes = spark.sparkContext.accumulator(0, _MaxAccumulatorParam())

    def track_size(arg):
        if isinstance(arg, pa.Table | pa.RecordBatch):
            max_bytes.add(arg.nbytes)
        return map(track_size, arg) if isinstance(arg, Iterator) else arg

    with patch.object(module, name, lambda *args: original_fn(*map(track_size, args))):
        yield max_bytes


@contextmanager
def watching(spark):
    """Yield an ``ExecutionMetrics`` that is populated from the event log when the block exits."""
    (log_path,), metrics = (
        Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"),
        ExecutionMetrics(),
    )
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    start_offset = log_path.stat().st_size
    yield metrics
    drain_listener_bus()
    with log_path.open("rb") as log:
        log.seek(max(start_offset - 1, 0))
        log.readline()
        for event in map(json.loads, log):
            if "sparkPlanInfo" in event:
                metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
            elif "Task Metrics" in event:
                metrics.tasks.append(event["Task Metrics"])
