"""SparkSession setup, shared job directories and concurrent execution of Spark actions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # HotSpot does not JIT-compile larger methods, so very wide models run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A few jobs together generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column operation doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# TCP adds about 40 ms to every Python task. Local mode only: cluster paths may be too long for a Unix domain socket.
_LOCAL_MODE_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    defaults = _SETTINGS | (
        _LOCAL_MODE_SETTINGS if master and _is_local_mode(master) else {}
    )
    builder = SparkSession.builder.appName("tierfit").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without that setting gets a temporary folder. A cluster must name
    one, because a machine-local folder would be lost with its machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tierfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(
    spark: SparkSession, job: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run of ``job`` under the shared directory."""
    return out_dir or f"{get_job_dir(spark, job)}/{uuid.uuid4().hex}"


def get_job_dir(spark: SparkSession, job: str) -> str:
    """Return the path under the shared directory that holds all runs of ``job``."""
    return f"{get_shared_dir(spark).rstrip('/')}/tierfit/{job}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(master: str) -> bool:
    return master.partition("[")[0] == "local"
