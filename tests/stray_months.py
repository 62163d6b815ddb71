"""Helpers for generating snapshots with mistyped years and detecting write tasks that must sort."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from regsnap import schemas
from regsnap.session import MAX_FILE_WRITERS_SETTING
from tests.made_up import append_parquet_file, data_files, raw_row, privacy_request_row
from tests.sessions import new_isolated_session

MAX_FILE_WRITERS = 6
SNAPSHOT_ROWS = 200

# Read each file in a separate task, regardless of the number of cores.
FEW_FILE_WRITERS_SETTINGS = {
    MAX_FILE_WRITERS_SETTING: str(MAX_FILE_WRITERS),
    "spark.sql.files.maxPartitionBytes": "1m",
}

_RUN_SETTING = "spark.regsnap.test.run"

_DELIVERY_SCHEMA = StructType([*schemas.RAW, StructField("row_no", schemas.LONG)])


def _generate_mistyped_snapshot(
    month: int, first_wrong_year: int, **overrides
) -> list[dict]:
    """Generate a synthetic snapshot preceded by a few rows with deliberately mistyped years."""
    years = [
        *range(first_wrong_year, first_wrong_year + MAX_FILE_WRITERS),
        *[2026] * SNAPSHOT_ROWS,
    ]
    return [
        raw_row(n, annee=year, mois=month, row_no=n, **overrides)
        for n, year in enumerate(years)
    ]


def write_mistyped_tables(output_dir: Path, source_dir: Path) -> Path:
    """Write initial, late, newer and delivery loads; symlink the other tables from ``source_dir``."""
    later_load = {"file_id": 2, "loaded_at": datetime(2026, 6, 2)}
    raw_rows = [
        *_generate_mistyped_snapshot(1, 2001),
        *_generate_mistyped_snapshot(1, 2001, **later_load),
        *_generate_mistyped_snapshot(5, 2051, **later_load),
    ]
    file_event = {
        "event_id": 1,
        "file_id": 900,
        "event_name": "created",
        "file_path": "900.parquet",
    }
    file_event["event_time"] = datetime(2026, 8, 2)
    append_parquet_file(output_dir / "raw_etablissements.parquet", raw_rows)
    append_parquet_file(
        output_dir / "delivery_typed.parquet",
        _generate_mistyped_snapshot(7, 2071, file_id=900),
        _DELIVERY_SCHEMA,
    )
    append_parquet_file(
        output_dir / "file_events.parquet", [file_event], schemas.FILE_EVENTS
    )
    append_parquet_file(
        output_dir / "privacy_requests.parquet",
        [privacy_request_row(1, 50)],
        schemas.PRIVACY_REQUESTS,
    )
    for table in source_dir.iterdir():
        if not (output_dir / table.name).exists():
            (output_dir / table.name).symlink_to(table)
    return output_dir


@contextmanager
def watching_tasks(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that runs a job and asserts snapshot tasks stay below the file writer limit."""
    original_write = DataFrameWriter.parquet
    tasks_by_run = defaultdict(lambda: defaultdict(list))

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        existing_files = data_files(path)
        original_write(writer, path)
        row_counts_by_task = tasks_by_run[writer._spark.conf.get(_RUN_SETTING, None)]
        # Files written by the same task share a name prefix up to the first dot.
        for file in data_files(path) - existing_files:
            row_counts_by_task[file.name.partition(".")[0]].append(
                pq.read_metadata(file).num_rows
            )

    def assert_no_sort_fallback(job: Callable, data_dir: Path) -> None:
        run_id = uuid4().hex
        job(
            new_isolated_session(
                spark, FEW_FILE_WRITERS_SETTINGS | {_RUN_SETTING: run_id}
            ),
            str(data_dir),
        )
        file_counts = [
            len(row_counts)
            for row_counts in tasks_by_run[run_id].values()
            if sum(row_counts) >= SNAPSHOT_ROWS
        ]
        assert file_counts
        assert max(file_counts) < MAX_FILE_WRITERS

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield assert_no_sort_fallback
