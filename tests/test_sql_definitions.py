"""Test that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from regsnap.jobs import discover_jobs
from regsnap.sql_definitions import sql_definition
from tests.comparison import assert_job_matches_sql
from tests.sessions import LARGE_DATA_SETTINGS, run_ahead, new_isolated_session

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if sql_definition(job)
}

SETTINGS = {
    "sample": {},
    "awkward": LARGE_DATA_SETTINGS
    | {"spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    data_dirs = {
        "sample": data_root / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def check_job(tables: str, job: str) -> None:
        assert_job_matches_sql(
            new_isolated_session(spark, SETTINGS[tables]),
            JOBS_WITH_SQL[job],
            data_dirs[tables],
        )

    with run_ahead(request, test_job_matches_its_definition, check_job) as futures:
        yield futures


@pytest.mark.parametrize("job", list(JOBS_WITH_SQL))
@pytest.mark.parametrize("tables", list(SETTINGS))
def test_job_matches_its_definition(request, comparisons, tables, job):
    comparisons[request.node.nodeid].result()
