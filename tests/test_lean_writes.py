"""Test that jobs write unsorted, well-compressed tables without a preconfigured session."""

import pytest

from regsnap.jobs import discover_jobs
from regsnap.sources.warehouse import Warehouse
from tests.made_up import make_raw_df, raw_row, count_values
from tests.sessions import run_ahead, new_isolated_session
from tests.writes import watching_writes

JOBS = [
    "erasure_full_cycle",
    "monthly_load_cycle",
    "erase_requested_units",
    "stream_erasure_requests",
    "deliveries_merge_cycle",
    "stream_fact_upsert",
    "fact_incremental_run",
    "fact_month_reload",
    "fact_staleness",
    "erasure_propagate_to_fact",
    "fact_full_refresh",
    "gated_build",
    "ingest_deliveries_batch",
    "ingest_notified_files_stream",
    "monitoring_daily_cycle",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir):
    with watching_writes(spark) as assert_unsorted_and_compressed:

        def check_job(job: str) -> None:
            assert_unsorted_and_compressed(discover_jobs()[job], awkward_dir)

        with run_ahead(
            request, test_a_job_writes_unsorted_and_compressed, check_job
        ) as futures:
            yield futures


def test_append_preserves_session_file_writer_limit(spark, tmp_path):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = new_isolated_session(spark, {config_key: "2"})
    raw_table = Warehouse(session, tmp_path).raw
    raw_table.append(
        make_raw_df(session, [raw_row(mois=month) for month in (1, 2, 3, 4) * 2])
    )
    assert session.conf.get(config_key) == "2"
    assert count_values(raw_table.rows(), "mois") == dict.fromkeys((1, 2, 3, 4), 2)


@pytest.mark.parametrize("job", JOBS)
def test_a_job_writes_unsorted_and_compressed(request, outcomes, job):
    outcomes[request.node.nodeid].result()
