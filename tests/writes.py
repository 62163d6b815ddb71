"""Test helpers for checking the query plan and compression of partitioned writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter, SparkSession

from tests.made_up import data_files
from tests.sessions import new_isolated_session

# Config key for the run ID that distinguishes writes from concurrent jobs. Streaming sessions inherit it.
_RUN_SETTING = "spark.regsnap.test.run"


def _read_compression_codecs(folder: str) -> set[str]:
    footers = map(pq.read_metadata, data_files(folder))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@contextmanager
def watching_writes(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that runs a job in an untuned, isolated session and checks its partitioned writes.

    Each write must be planned without a per-task sort and use Zstandard compression.
    """
    probe_table = f"probe_{uuid4().hex}"
    original_parquet = DataFrameWriter.parquet
    recorded_writes = []

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        if any(Path(path).glob("*=*/**/*.parquet")):
            plan_df = writer._spark.sql(
                f"EXPLAIN INSERT INTO {probe_table} SELECT id, id FROM range(2)"
            )
            assert "WriteFiles" in plan_df.first().plan
            run_id = writer._spark.conf.get(_RUN_SETTING, None)
            recorded_writes.append(
                (
                    run_id,
                    "Sort" in plan_df.first().plan,
                    *_read_compression_codecs(path),
                )
            )

    def assert_writes_zstd_without_sort(job: Callable, data_dir: Path) -> None:
        run_id = uuid4().hex
        session = new_isolated_session(spark, {_RUN_SETTING: run_id})
        session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
        job(session, str(data_dir))
        assert {entry[1:] for entry in recorded_writes if entry[0] == run_id} == {
            (False, "ZSTD")
        }

    spark.sql(
        f"CREATE TABLE {probe_table} (id long, part long) USING parquet PARTITIONED BY (part)"
    )
    try:
        with patch.object(DataFrameWriter, "parquet", write_and_record):
            yield assert_writes_zstd_without_sort
    finally:
        spark.sql(f"DROP TABLE {probe_table}")
