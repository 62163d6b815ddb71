"""A stream that is fed in several sittings ends where its SQL definition does."""

import shutil
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from regsnap.plans.ingestion.jobs import raw_resent_files
from regsnap.plans.models.fact import get_daily_fact_table
from regsnap.plans.profiling.jobs import grain_duplicates
from regsnap.sources.dataset import stream_table
from regsnap.sources.tables import AppendTable
from regsnap.sources.warehouse import RAW_TABLE
from regsnap.sql_definitions import sql_definition
from regsnap.streaming import jobs
from regsnap.streaming.aggregates import count_daily_volume
from regsnap.streaming.fact import arrival_log, increment_fact
from tests.comparison import assert_matches_sql
from tests.made_up import append_parquet_file, data_files, raw_row, count_values
from tests.sessions import run_ahead

NUM_RUNS = 3

STREAMED_TABLES = {
    jobs.ingest_notified_files_stream: "file_events",
    jobs.stream_erasure_requests: "privacy_requests",
    jobs.stream_erasure_suppression: RAW_TABLE,
    jobs.stream_fact_increment: RAW_TABLE,
    jobs.stream_fact_upsert: RAW_TABLE,
    jobs.stream_commune_counts: RAW_TABLE,
    jobs.stream_daily_volume: RAW_TABLE,
    jobs.stream_drop_repeats: RAW_TABLE,
}


def run_incrementally(spark, job, source: Path, scratch: Path):
    """Run the job again after each part of its shuffled input, and return its last result."""
    name = f"{STREAMED_TABLES[job]}.parquet"
    folder = shutil.copytree(
        source, scratch / "data", ignore=shutil.ignore_patterns(name)
    )
    Path(folder, name).mkdir()
    rows = pq.read_table(source / name)
    rows = rows.take(Random(1).sample(range(len(rows)), len(rows)))
    if job is jobs.stream_fact_increment:
        rows = rows.sort_by("loaded_at")

    size = len(rows) // NUM_RUNS + 1
    for sitting in range(NUM_RUNS):
        pq.write_table(
            rows.slice(sitting * size, size), folder / name / f"{sitting}.parquet"
        )
        result = job(spark, str(folder), scratch / "warehouse")
    return result


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    scratch = tmp_path_factory.mktemp("streams")

    def feed(job):
        return run_incrementally(spark, job, awkward_dir, scratch / job.__name__)

    with run_ahead(
        request, test_arrival_order_batch_boundaries_and_restarts, feed
    ) as started:
        yield started


@pytest.mark.parametrize("job", list(STREAMED_TABLES))
def test_arrival_order_batch_boundaries_and_restarts(
    request, results, job, awkward_dir
):
    assert_matches_sql(
        results[request.node.nodeid].result(), sql_definition(job), awkward_dir
    )


def test_a_stream_with_an_interval_keeps_running(spark, warehouse, tmp_path):
    folder = tmp_path / f"{RAW_TABLE}.parquet"
    append_parquet_file(folder, [raw_row()])
    raw = stream_table(spark, tmp_path, RAW_TABLE)
    query = count_daily_volume(raw, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(tmp_path / "outside", [raw_row(2)]).rename(
            folder / "second.parquet"
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert count_values(warehouse.daily_volume.read(), "total_rows") == {2: 1}


def test_a_missing_table_is_not_taken_for_a_silent_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, tmp_path, RAW_TABLE)


def test_the_increment_resumes_in_the_middle_of_a_backlog(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = [raw_row(mois=n, loaded_at=datetime(2026, n, 28)) for n in (3, 1, 2)]
    append_parquet_file(tmp_path / f"{RAW_TABLE}.parquet", rows)
    raw = stream_table(spark, tmp_path, RAW_TABLE)
    fact = get_daily_fact_table(warehouse)
    append = AppendTable.append

    def append_twice_only(table, *arguments):
        assert table.batches() < 2, "stopped for the test"
        return append(table, *arguments)

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patched.setattr(AppendTable, "append", append_twice_only)
        increment_fact(raw, warehouse, rows_per_step=1).awaitTermination()
    assert count_values(fact.rows(), "mois_snapshot") == {1: 1, 2: 1}
    written = data_files(fact.path)
    increment_fact(raw, warehouse, rows_per_step=1).awaitTermination()
    assert count_values(fact.rows(), "mois_snapshot") == {1: 1, 2: 1, 3: 1}
    assert written < data_files(fact.path)

    append_parquet_file(tmp_path / f"{RAW_TABLE}.parquet", rows[:2])
    increment_fact(raw, warehouse).awaitTermination()
    overtaken = arrival_log(warehouse).rows().filter("out_of_order")
    assert count_values(overtaken, "partition_annee_mois") == {"2026-01": 1}


def test_names_crafted_to_share_a_fast_hash_stay_distinct(spark, warehouse, tmp_path):
    # Made up so that their XXH64 is the same under every seed.
    names = [
        "!!!~~~~!AAAAAAAAAAAAAAAAAAAAAAAA!!!!~!~~BBBBBBBBBBBBBBBBBBBBBBBB",
        '5#j^"SK"AAAAAAAAAAAAAAAAAAAAAAAA!!!!81>gBBBBBBBBBBBBBBBBBBBBBBBB',
    ]
    for file_id, name in enumerate(names):
        row = raw_row(file_id=file_id, denomination_unite_legale=name)
        append_parquet_file(tmp_path / f"{RAW_TABLE}.parquet", [row])
        in_two_batches = jobs.stream_drop_repeats(spark, tmp_path, warehouse.root)
    assert (
        in_two_batches.count() == jobs.stream_drop_repeats(spark, tmp_path).count() == 2
    )
    assert count_values(raw_resent_files(spark, tmp_path), "resent") == {False: 2}
    assert grain_duplicates(spark, tmp_path).first().version_count == 2
