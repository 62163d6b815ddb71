"""Tests that partitioning-sensitive jobs stay correct when shuffle output is repeatedly lost."""

import pytest

from regsnap.plans.models.jobs import fact_merge_corrections
from regsnap.plans.privacy.jobs import audit_log_newest_first, erase_requested_units
from regsnap.plans.quality.jobs import quality_status_periods
from tests.comparison import assert_job_matches_sql
from tests.sessions import (
    LARGE_DATA_SETTINGS,
    NO_COALESCE_SETTINGS,
    new_isolated_session,
)


@pytest.mark.usefixtures("losing_shuffles")
@pytest.mark.parametrize(
    "job",
    [
        audit_log_newest_first,
        quality_status_periods,
        erase_requested_units,
        fact_merge_corrections,
    ],
)
def test_recomputing_lost_shuffle_output_preserves_results(spark, job, awkward_dir):
    assert_job_matches_sql(
        new_isolated_session(spark, LARGE_DATA_SETTINGS | NO_COALESCE_SETTINGS),
        job,
        awkward_dir,
    )
