"""Tests for the nightly and gated builds against the SQL definitions of their layers and suites."""

from collections import Counter

import pytest

from regsnap.plans.models import jobs
from regsnap.plans.models.build import Build
from regsnap.plans.models.staging import STAGING_VIEW
from regsnap.plans.quality import jobs as quality
from regsnap.settings import RUN_DATE
from regsnap.sources.warehouse import MONTH_LABEL, Warehouse
from regsnap.sql_definitions import sql_definition
from tests.comparison import fetch_rows
from tests.made_up import (
    NULL_ATTRIBUTES,
    append_parquet_file,
    make_raw_df,
    raw_row,
    count_values,
)

LAYERS = {
    "raw": ("FROM raw_etablissements", quality.quality_source_suite),
    "staging": (
        sql_definition(jobs.staging_establishments),
        quality.quality_staging_suite,
    ),
    "actives": (sql_definition(jobs.active_establishments), None),
    "fact": (sql_definition(jobs.fact_full_refresh), quality.quality_fact_suite),
    "mart": (sql_definition(jobs.commune_mart), None),
}

VALID_ROWS = [raw_row(unit) for unit in range(1_000)]


@pytest.fixture
def folder_with(tmp_path):
    return lambda rows: str(
        append_parquet_file(tmp_path / "raw_etablissements.parquet", rows).parents[1]
    )


def test_nightly_build_reports_row_counts_and_test_results(spark, data_dir):
    expected = Counter()
    for layer, (query, suite) in LAYERS.items():
        statuses = (
            [row[-1] for row in fetch_rows(sql_definition(suite), data_dir)]
            if suite
            else []
        )
        status_counts = [statuses.count(status) for status in ("pass", "warn", "fail")]
        expected[
            layer, len(fetch_rows(query, data_dir)), len(statuses), *status_counts
        ] += 1
    assert count_values(jobs.nightly_build_and_test(spark, data_dir)) == expected


def test_nightly_rerun_leaves_models_unchanged_and_records_new_run(
    spark, warehouse, folder_with
):
    input_dir = folder_with(VALID_ROWS)
    results = [
        jobs.nightly_build_and_test(spark, input_dir, root=warehouse.root)
        for _ in range(2)
    ]
    assert count_values(results[0]) == count_values(results[1])
    history_df = warehouse.test_history.rows()
    assert count_values(history_df, "run_id", "status") == {
        (1, "pass"): 30,
        (2, "pass"): 30,
    }
    assert len(count_values(history_df, "result_id")) == 60
    assert spark.table(STAGING_VIEW).count() == len(VALID_ROWS)


def test_builds_only_selected_layer(spark, warehouse, folder_with):
    input_dir = folder_with(VALID_ROWS[:1])
    result_df = jobs.nightly_build_and_test(
        spark, input_dir, root=warehouse.root, layers=["mart"]
    )
    assert count_values(result_df, "layer") == {"mart": 1}
    assert warehouse.mart.exists() and not warehouse.fact.exists()
    with pytest.raises(ValueError, match="unknown layers"):
        jobs.nightly_build_and_test(spark, input_dir, layers=["marts"])


@pytest.mark.parametrize(
    ("hold_future", "newest"), [(False, "2206-01"), (True, "2026-02")]
)
def test_future_year_blocks_incremental_fact_load_unless_held_back(
    spark, warehouse, hold_future, newest
):
    rows = [raw_row(mois=1), raw_row(annee=2206), raw_row(mois=2)]
    for loaded_rows in (rows[:2], rows):
        Build(
            warehouse,
            make_raw_df(spark, loaded_rows),
            RUN_DATE,
            hold_future=hold_future,
        ).store_fact()
    assert count_values(warehouse.fact.read(), MONTH_LABEL) == {"2026-01": 1, newest: 1}


def test_failure_blocks_downstream_stages_but_warning_does_not(
    spark, tmp_path, folder_with
):
    input_dir = folder_with(
        [
            *VALID_ROWS,
            raw_row(-1, **NULL_ATTRIBUTES),
            raw_row(-2, code_departement="45"),
        ]
    )
    assert count_values(
        jobs.gated_build(spark, input_dir, root=tmp_path / "builds")
    ) == Counter(
        [
            ("all", "raw", "fail", 1_002),
            *[("all", stage, "skipped", None) for stage in ("staging", "fact", "mart")],
            ("screened", "raw", "pass", 1_001),
            ("screened", "staging", "warn", 1_001),
            ("screened", "fact", "fail", 1_001),
            ("screened", "mart", "pass", 1),
        ]
    )
    blocked, screened = (
        Warehouse(spark, tmp_path / "builds" / name) for name in ("all", "screened")
    )
    assert not blocked.fact.exists() and not blocked.mart.exists()
    assert [build.test_history.rows().count() for build in (blocked, screened)] == [
        7,
        30,
    ]
    assert count_values(
        screened.table("quarantined_rows").read(), "code_departement"
    ) == {"45": 1}


def test_valid_rows_pass_all_quality_gates(spark, folder_with):
    assert count_values(jobs.gated_build(spark, folder_with(VALID_ROWS)), "status") == {
        "pass": 8
    }


def test_file_gate_publishes_or_holds_entire_files(spark, warehouse, folder_with):
    held_rows = [raw_row(file_id=2), raw_row(file_id=2, siren=None)]
    input_dir = folder_with(
        [raw_row(), *held_rows, raw_row(file_id=3, **NULL_ATTRIBUTES)]
    )
    decisions_df = quality.quality_file_gate(spark, input_dir, warehouse.root)
    expected = Counter([(1, "publish"), (2, "hold"), (3, "warn")])
    assert count_values(decisions_df, "file_id", "decision") == expected
    assert count_values(warehouse.table("held_rows").read(), "file_id") == {2: 2}
    assert count_values(warehouse.table("published_rows").read(), "file_id") == {
        1: 1,
        3: 1,
    }
