"""Tests for the staging, fact and mart models using synthetic rows."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.functions.dates import utc_now
from regsnap.operators.pii import get_pii_columns
from regsnap.plans.models import jobs
from regsnap.plans.models.fact import (
    LOAD_TIME_COLUMN,
    build_fact,
    fact_rows,
    reload_late_months,
)
from regsnap.plans.models.mart import aggregate_to_mart
from regsnap.plans.models.staging import (
    PII_COLUMNS,
    build_actives,
    publish_staging_view,
    build_staging,
)
from regsnap.plans.models.staleness import classify_month_staleness, repair_months
from regsnap.plans.privacy.erasure import propagate_erasures
from regsnap.plans.quality.jobs import quality_fact_suite
from regsnap.settings import REPLAY_CUTOFF
from regsnap.sources.frames import records_to_df
from regsnap.sources.tables import TASKS_PER_SHARD
from regsnap.sources.warehouse import MONTH_LABEL
from tests.made_up import (
    append_parquet_file,
    data_files,
    count_files_containing,
    make_raw_df,
    raw_row,
    privacy_request_row,
    count_values,
)

LATER_LOAD_TIME = datetime(2026, 6, 1)


@pytest.fixture
def months(spark):
    """Return a factory that builds a raw DataFrame with one row per given month of 2026."""
    return lambda *month_numbers: make_raw_df(
        spark, [raw_row(mois=month) for month in month_numbers]
    )


def test_staging_view_reflects_new_raw_files_and_has_pii_tags(spark, tmp_path):
    append_parquet_file(tmp_path, [raw_row(1)])
    view = publish_staging_view(spark, str(tmp_path), "followed")
    assert set(get_pii_columns(view)) == set(PII_COLUMNS)
    append_parquet_file(tmp_path, [raw_row(2), raw_row(3, annee=1900)])
    assert spark.table("followed").count() == 2


def test_flags_propagate_nulls(spark):
    states = [("oui", "Actif"), ("Oui", " Actif"), (None, None)]
    rows = [
        raw_row(etablissement_siege=head_office, etat_admin_etab=state)
        for head_office, state in states
    ]
    flags = count_values(fact_rows(make_raw_df(spark, rows)), "est_siege", "est_actif")
    assert flags == Counter([(True, True), (False, False), (None, None)])


def test_epoch_date_fallback_is_opt_in(spark):
    raw_df = make_raw_df(
        spark, [raw_row(date_creation_etab_parsed=None, date_creation_etab=0)]
    )
    assert build_staging(raw_df).first().date_creation_etab is None
    assert build_staging(raw_df, repair_dates=True).first().date_creation_etab == date(
        1970, 1, 1
    )


def test_mart_groups_missing_category_separately_from_default_label(spark):
    rows = [
        raw_row(categorie_entreprise=value)
        for value in (None, " [ND]", "Non renseignée")
    ]
    mart_df = aggregate_to_mart(
        build_actives(build_staging(make_raw_df(spark, rows))), date(2030, 1, 1)
    )
    actual = count_values(
        mart_df, "categorie_entreprise", "nb_etablissements", "anciennete_moy_annees"
    )
    assert actual == Counter([("Non renseignée", 2, 10.0), ("Non renseignée", 1, 10.0)])


def test_mart_optionally_reports_most_frequent_activity(spark):
    rows = [
        raw_row(activite_principale_etab=code) for code in [*"ACCBB", None, None, None]
    ]
    active_df = build_actives(build_staging(make_raw_df(spark, rows)))
    as_of_date = date(2026, 1, 1)
    assert aggregate_to_mart(active_df, as_of_date).first().naf_dominant == "A"
    assert (
        aggregate_to_mart(active_df, as_of_date, most_frequent=True)
        .first()
        .naf_dominant
        == "B"
    )


def test_incremental_run_only_appends_newer_months(warehouse, months):
    fact = warehouse.fact
    build_fact(fact, months(2))
    first_files = data_files(fact.path)
    build_fact(fact, months(1, 2, 2, 3, 3))
    assert count_values(fact.read(), MONTH_LABEL) == {"2026-02": 1, "2026-03": 2}
    assert len(count_values(fact.read(), LOAD_TIME_COLUMN)) == 2
    assert set(get_pii_columns(fact.read())) == set(PII_COLUMNS)

    second_files = data_files(fact.path)
    build_fact(fact, months(1, 2, 2, 3, 3))
    assert first_files < second_files == data_files(fact.path)

    build_fact(fact, months(1), full_refresh=True)
    assert count_values(fact.read(), MONTH_LABEL) == {"2026-01": 1}


def test_empty_fact_table_is_fully_loaded_unless_fill_empty_is_false(warehouse, months):
    build_fact(warehouse.fact, months())
    build_fact(warehouse.fact, months(1), fill_empty=False)
    assert warehouse.fact.read().isEmpty()
    build_fact(warehouse.fact, months(1))
    assert warehouse.fact.read().count() == 1


def test_fact_schema_evolves_with_model(warehouse, months):
    fact = warehouse.fact
    build_fact(fact, months(1))
    first_files = data_files(fact.path)
    build_fact(
        fact, months(2), lambda df: fact_rows(df).withColumn("origin", F.lit("feed"))
    )
    assert count_values(fact.read(), "mois_snapshot", "origin") == Counter(
        [(1, None), (2, "feed")]
    )
    assert first_files < data_files(fact.path)

    build_fact(fact, months(3), lambda df: fact_rows(df).drop("denomination"))
    assert fact.read().count() == 3
    for file in data_files(fact.path):
        assert not {"origin", "denomination"} & set(pq.read_schema(file).names)


def test_reload_leaves_other_months_unchanged(spark, warehouse, months):
    fact = warehouse.fact
    build_fact(fact, months(1, 2))
    january_files = data_files(Path(fact.path, f"{MONTH_LABEL}=2026-01"))
    late_df = make_raw_df(
        spark, [raw_row(mois=month, loaded_at=LATER_LOAD_TIME) for month in (2, 3)]
    )
    assert reload_late_months(fact, months(1, 2).union(late_df), LATER_LOAD_TIME) == [
        "2026-02"
    ]
    assert count_values(fact.read(), MONTH_LABEL) == {"2026-01": 1, "2026-02": 2}
    assert january_files < data_files(fact.path)


def test_drift_is_detected_and_repaired_even_when_row_counts_match(
    spark, warehouse, months
):
    fact = warehouse.fact
    build_fact(fact, months(1, 2, 3, 5))
    raw_df = months(1, 4, 5, 6).union(
        make_raw_df(spark, [raw_row(mois=2, code_postal="[EFFACE]")])
    )

    def get_month_states() -> list[str]:
        return [
            row.state
            for row in classify_month_staleness(fact, raw_df)
            .orderBy(MONTH_LABEL)
            .collect()
        ]

    assert get_month_states() == [
        "current",
        "stale",
        "orphaned",
        "missed",
        "current",
        "pending",
    ]
    january_files = data_files(Path(fact.path, f"{MONTH_LABEL}=2026-01"))
    reloaded_months = count_values(
        repair_months(fact, raw_df).filter("reloaded"), MONTH_LABEL
    )
    assert sorted(reloaded_months) == ["2026-02", "2026-03", "2026-04"]
    assert get_month_states() == ["current", "current", "current", "current", "pending"]
    assert january_files < data_files(fact.path)


def test_high_water_mark_ignores_emptied_month(warehouse, months):
    build_fact(warehouse.fact, months(1, 9))
    repair_months(warehouse.fact, months(1))
    build_fact(warehouse.fact, months(1, 2))
    assert count_values(warehouse.fact.read(), MONTH_LABEL) == {
        "2026-01": 1,
        "2026-02": 1,
    }


def test_multi_shard_month_is_erased_per_shard_and_reloaded_in_full(
    spark, warehouse, months
):
    fact = warehouse.fact
    num_tasks = TASKS_PER_SHARD + 1
    units_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "lpad(id, 9, '0') AS siren",
        "lpad(id, 14, '0') AS siret",
        "2026 AS annee",
        "1 AS mois",
    )
    build_fact(fact, units_df.unionByName(months(), allowMissingColumns=True))
    files_before = data_files(fact.path)
    requests_df = records_to_df(
        spark, [privacy_request_row(1, num_tasks - 1)], schemas.PRIVACY_REQUESTS
    )
    assert propagate_erasures(fact, requests_df) == 1
    assert len(files_before - data_files(fact.path)) == 1
    repair_months(fact, months(1))
    assert fact.read().count() == spark.read.parquet(fact.path).count() == 1


def test_jobs_use_existing_warehouse_fact_table(spark, warehouse):
    warehouse.raw.append(
        make_raw_df(spark, [raw_row(1), raw_row(2, loaded_at=LATER_LOAD_TIME)])
    )
    build_fact(warehouse.fact, warehouse.raw.rows())
    assert count_values(jobs.fact_staleness(spark, warehouse.root)) == {
        ("2026-01", 2, 2, "current"): 1
    }

    build_fact(warehouse.fact, make_raw_df(spark, [raw_row(1)] * 2), full_refresh=True)
    assert (
        quality_fact_suite(spark, warehouse.root)
        .filter("kind = 'unique'")
        .first()
        .failures
        == 1
    )
    warehouse.raw.append(make_raw_df(spark, [raw_row(mois=2)]))
    job_args = spark, warehouse.root, REPLAY_CUTOFF, warehouse.root
    assert count_values(jobs.fact_incremental_run(*job_args), "run_no") == {1: 2, 2: 1}
    assert count_values(jobs.fact_month_reload(*job_args), "reloaded") == {
        True: 1,
        False: 1,
    }
    assert count_values(jobs.fact_staleness(*job_args), "state") == {"current": 2}
    actions = [
        count_values(jobs.fact_merge_corrections(*job_args), "merge_action")
        for _ in range(2)
    ]
    assert actions == [{"kept": 2, "inserted": 1}, {"kept": 2, "updated": 1}]


def test_full_refresh_is_atomic_and_can_be_rolled_back(warehouse, months):
    fact = warehouse.fact
    build_fact(fact, months(1))
    rows_before = count_values(fact.rows())
    files_before = data_files(fact.path)
    failing_df = months(2).withColumn("region", F.raise_error("torn").cast("string"))
    with pytest.raises(Exception, match="torn"):
        build_fact(fact, failing_df, full_refresh=True)
    assert (count_values(fact.rows()), data_files(fact.path)) == (
        rows_before,
        files_before,
    )

    build_fact(
        fact, months(2), lambda df: fact_rows(df).drop("region"), full_refresh=True
    )
    assert count_values(fact.rows(), MONTH_LABEL) == {"2026-02": 1}
    fact.roll_back()
    assert (count_values(fact.rows()), data_files(fact.path)) == (
        rows_before,
        files_before,
    )


def test_previous_fact_version_is_retained_for_seven_days(warehouse, months):
    fact = warehouse.fact
    for month in (1, 2):
        build_fact(fact, months(month), full_refresh=True)
    fact.expire_versions(utc_now() + timedelta(days=6))
    assert count_files_containing(warehouse.root, "FIRME") == 2
    fact.expire_versions(utc_now() + timedelta(days=8))
    assert count_files_containing(warehouse.root, "FIRME") == 1
    with pytest.raises(FileNotFoundError, match="no replaced version"):
        fact.roll_back()
