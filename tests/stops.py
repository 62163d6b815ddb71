"""Fault injection helpers that crash a job at each write and verify that a rerun recovers."""

import shutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from regsnap.sources.files import HadoopFileSystem
from regsnap.sources.warehouse import Warehouse
from tests.made_up import data_files
from tests.sessions import THREADS

Step = Callable[[Warehouse], object]

_CRASH_MESSAGE = "stopped for the test"


@dataclass
class _CrashState:
    """Tracks how many crash points a run has reached and which one should trigger a failure."""

    fatal: int | None
    moments: int = 0
    unnoted_writes: int = 0

    def dies_now(self) -> bool:
        self.moments += 1
        return self.moments == self.fatal


class _FaultInjector:
    """Crashes runs during a Parquet commit, before its metadata write, or after any metadata write."""

    def __init__(self) -> None:
        self.runs: dict[Path, _CrashState] = {}
        self._write = DataFrameWriter.parquet
        self._note = HadoopFileSystem.create_text

    def _run_at(self, path: str) -> _CrashState:
        return next(self.runs[root] for root in Path(path).parents if root in self.runs)

    def write(self, writer: DataFrameWriter, path: str) -> None:
        state = self._run_at(path)
        existing_files = data_files(path)
        self._write(writer, path)
        state.unnoted_writes += 1
        if state.dies_now():
            # Simulate a partial commit: the old files are gone and only half of the new ones exist.
            for file in sorted(data_files(path) - existing_files)[::2]:
                file.unlink()
            raise InterruptedError(_CRASH_MESSAGE)

    def note(self, fs: HadoopFileSystem, path: str, text: str) -> None:
        state = self._run_at(path)
        if state.unnoted_writes:
            state.unnoted_writes -= 1
            if state.dies_now():
                raise InterruptedError(_CRASH_MESSAGE)
        self._note(fs, path, text)
        if state.dies_now():
            raise InterruptedError(_CRASH_MESSAGE)


def assert_survives_every_stop(
    spark: SparkSession,
    folder: Path,
    prepare: Step,
    job: Step,
    contents: Step,
    inspect_stopped: Step | None = None,
) -> object:
    """Assert that a rerun after any crash produces the same contents as an uninterrupted run.

    ``inspect_stopped`` is called with the warehouse after each crash, before the rerun.

    Returns:
        The result of ``contents`` for the uninterrupted run.
    """
    initial_dir = folder / "start"
    initial_dir.mkdir()
    prepare(Warehouse(spark, initial_dir))
    injector = _FaultInjector()
    crash_point_counts = {}

    def run_scenario(crash_point: int | None) -> object:
        root = shutil.copytree(initial_dir, folder / f"stop-{crash_point}")
        injector.runs[root] = _CrashState(crash_point)
        if crash_point:
            with pytest.raises(Exception, match=_CRASH_MESSAGE):
                job(Warehouse(spark, root))
            if inspect_stopped:
                inspect_stopped(Warehouse(spark, root))
        job(Warehouse(spark, root))
        crash_point_counts[crash_point] = injector.runs[root].moments
        return contents(Warehouse(spark, root))

    with (
        patch.object(DataFrameWriter, "parquet", lambda *args: injector.write(*args)),
        patch.object(
            HadoopFileSystem, "create_text", lambda *args: injector.note(*args)
        ),
        ThreadPoolExecutor(THREADS) as pool,
    ):
        expected = run_scenario(None)
        num_crash_points = crash_point_counts[None]
        assert num_crash_points > 0
        for crash_point, actual in enumerate(
            pool.map(run_scenario, range(1, num_crash_points + 1)), start=1
        ):
            assert (
                actual == expected
            ), f"after a stop at moment {crash_point} of {num_crash_points}"
    return expected
