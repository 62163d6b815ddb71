"""Test that extra month partitions from mistyped years do not trigger a sort in snapshot writes."""

import pytest
from pyspark.sql import functions as F

from regsnap.jobs import discover_jobs
from regsnap.sources.warehouse import Warehouse
from tests.made_up import count_values
from tests.sessions import run_ahead, new_isolated_session
from tests.stray_months import (
    FEW_FILE_WRITERS_SETTINGS,
    MAX_FILE_WRITERS,
    watching_tasks,
    write_mistyped_tables,
)

JOBS = [
    "monthly_load_cycle",
    "erase_requested_units",
    "stream_erasure_requests",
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


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(
        new_isolated_session(spark, FEW_FILE_WRITERS_SETTINGS), tmp_path
    ).table("things", "part")


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    data_dir = write_mistyped_tables(tmp_path_factory.mktemp("mistyped"), awkward_dir)
    with watching_tasks(spark) as assert_snapshots_unsorted:

        def check_job(job: str) -> None:
            assert_snapshots_unsorted(discover_jobs()[job], data_dir)

        with run_ahead(
            request, test_mistyped_years_make_no_job_sort_a_snapshot, check_job
        ) as futures:
            yield futures


def make_partitioned_df(table, partition_expr: str):
    return table.spark.range(400, numPartitions=4).selectExpr(
        "id % 3 AS key", f"{partition_expr} AS part"
    )


@pytest.mark.parametrize(
    "part", ["IF(id < 20, nullif(id, 9), 99)", "IF(id < 20, id, NULL)"]
)
def test_shuffles_only_smallest_partitions_and_preserves_rows(table, part):
    df = make_partitioned_df(table, part)
    repartitioned_df = table.strays_apart(df)
    assert count_values(repartitioned_df) == count_values(df)
    rows_per_task = count_values(repartitioned_df.select(F.spark_partition_id()))
    assert [rows_per_task[task] for task in range(4)] == [
        80 + MAX_FILE_WRITERS - 2,
        100,
        100,
        100,
    ]


def test_many_ordered_partitions_are_not_shuffled(table):
    df = make_partitioned_df(table, "id DIV 20")
    assert table.strays_apart(df) is df


@pytest.mark.parametrize("job", JOBS)
def test_mistyped_years_make_no_job_sort_a_snapshot(request, outcomes, job):
    outcomes[request.node.nodeid].result()
