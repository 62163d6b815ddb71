"""Spark sessions for tests on small data."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from regsnap.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from regsnap.session import build_session
from regsnap.sources.scratch import SHARED_FOLDER_SETTING

THREADS = 6

# Force large-table code paths on small tables: disable broadcast joins and salt hot keys.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Disable AQE coalescing so that even small inputs are spread over all shuffle partitions.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Reduce compilation and checksum overhead, which dominates when running thousands of tiny jobs.
_SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session with its catalog and, if needed, checkpoints under ``base_dir``."""
    settings = _SMALL_DATA_SETTINGS | {
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


def new_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own configuration and temporary views."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def run_ahead(request, test: Callable, case: Callable) -> Iterator[dict[str, Future]]:
    """Submit ``case`` for each selected parametrization of ``test``; yield futures by node ID.

    Cases on small data leave most cores idle, so several run concurrently.
    """
    selected = [item for item in request.session.items if item.function is test]
    with ThreadPoolExecutor(THREADS) as pool:
        yield {
            item.nodeid: pool.submit(case, **item.callspec.params) for item in selected
        }
        pool.shutdown(cancel_futures=True)
