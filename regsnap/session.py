"""Create a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Covers several years of monthly partitions, or fewer if mistyped years add extra partitions.
_MAX_FILE_WRITERS = 64

# Results do not depend on these settings. Resource sizing is left to the cluster.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "2m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_STEPS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("regsnap").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    Without them, a task sorts all its rows, uncompressed, before writing any. The setting is never
    reset, because another thread may have planned a write without a sort that relies on it.
    """
    if spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_SETTING, _MAX_FILE_WRITERS)


def max_partitions_per_task(spark: SparkSession) -> int:
    """Return how many partitions a task can write before the writer limit triggers a sort."""
    return int(spark.conf.get(MAX_FILE_WRITERS_SETTING, str(_MAX_FILE_WRITERS))) - 1


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Tasks from one step use the executor slots that another leaves idle. If a step fails, the others
    still finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
