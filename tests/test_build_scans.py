"""Tests that builds use the raw table's partition directories to avoid scans where possible."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest

from regsnap.plans.models.build import Build
from regsnap.plans.models.fact import LOAD_TIME_COLUMN, fact_rows
from regsnap.plans.models.staging import STAGING_VIEW
from regsnap.settings import RUN_DATE
from regsnap.sources.warehouse import MONTH_LABEL, Warehouse
from tests.made_up import data_files, make_raw_df, raw_row, count_values
from tests.sessions import new_isolated_session
from tests.stray_months import FEW_FILE_WRITERS_SETTINGS, MAX_FILE_WRITERS

# Synthetic data with duplicate rows, nulls and deliberately mistyped months.
DATED_ROWS = [
    raw_row(1),
    raw_row(1),
    raw_row(2, mois=2, siren=None),
    raw_row(3, mois=3, siret=None),
]
UNDATED_ROWS = [raw_row(4, annee=2206), raw_row(5, annee=None), raw_row(6, mois=13)]

SINGLE_TASK_SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.minPartitionNum": "1",
}


def test_full_build_precounts_only_undated_rows(spark, warehouse, monkeypatch):
    for _ in range(2):
        warehouse.raw.append(make_raw_df(spark, DATED_ROWS + UNDATED_ROWS))
    original_count = warehouse.fact.rows_per_partition
    recorded_counts = []

    def count_spy(df):
        recorded_counts.append(original_count(df))
        return recorded_counts[-1]

    monkeypatch.setattr(warehouse.fact, "rows_per_partition", count_spy)
    expected = count_values(fact_rows(warehouse.raw.rows()).drop(LOAD_TIME_COLUMN))
    for full_refresh in (False, True):
        replace(Build.of(warehouse, RUN_DATE), full_refresh=full_refresh).store_fact()
        assert count_values(warehouse.fact.rows().drop(LOAD_TIME_COLUMN)) == expected
    assert recorded_counts == [{f"{MONTH_LABEL}=2206-01": 2}] * 2


@pytest.mark.parametrize("rows", [[], DATED_ROWS])
def test_raw_table_emptiness_is_checked_only_when_publishing_view(
    spark, tmp_path, rows
):
    session = spark.newSession()
    warehouse = Warehouse(session, tmp_path)
    raw_df = make_raw_df(session, rows)
    warehouse.raw.append(raw_df)
    with patch.object(type(raw_df), "isEmpty") as mock_is_empty:
        build = Build.of(warehouse, RUN_DATE)
        build.store_fact()
        build.store_mart()
    mock_is_empty.assert_not_called()
    build.run(["staging"])
    assert session.catalog.tableExists(STAGING_VIEW) == bool(rows)


@pytest.mark.parametrize("first_wrong_year", [2001, 2201])
def test_outlier_months_are_isolated_with_or_without_raw_partition(
    spark, tmp_path, first_wrong_year
):
    warehouse = Warehouse(
        new_isolated_session(
            spark, FEW_FILE_WRITERS_SETTINGS | SINGLE_TASK_SCAN_SETTINGS
        ),
        tmp_path,
    )
    years = [*range(first_wrong_year, first_wrong_year + MAX_FILE_WRITERS), 2026, 2026]
    warehouse.raw.append(
        make_raw_df(warehouse.spark, [raw_row(annee=year) for year in years])
    )
    Build.of(warehouse, RUN_DATE).store_fact()
    assert count_values(warehouse.fact.rows(), "annee_snapshot") == Counter(years)
    # Files written by the same task share a name prefix up to the first dot.
    files_per_task = Counter(
        file.name.partition(".")[0] for file in data_files(warehouse.fact.path)
    )
    assert max(files_per_task.values()) == MAX_FILE_WRITERS - 1
