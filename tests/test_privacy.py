"""Tests for erasure, the audit log and exports. All persons and requests are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.operators.pii import get_pii_columns
from regsnap.plans.ingestion.export import export_snapshots, get_snapshot_export_table
from regsnap.plans.ingestion.loading import conform_deliveries, load_deliveries
from regsnap.plans.ingestion.undo import remove_files, restore_files, restore_rows
from regsnap.plans.models.build import Build
from regsnap.plans.models.cycle import merge_deliveries
from regsnap.plans.models.fact import LOAD_TIME_COLUMN, build_fact, merge_corrections
from regsnap.plans.models.jobs import fact_full_refresh
from regsnap.plans.models.staging import PII_COLUMNS, build_staging
from regsnap.plans.models.staleness import repair_months
from regsnap.plans.privacy import erasure, exposure, jobs
from regsnap.plans.privacy.triage import triage_requests
from regsnap.settings import RUN_DATE
from regsnap.sources.frames import records_to_df
from regsnap.sources.tables import TASKS_PER_SHARD
from tests.made_up import (
    append_parquet_file,
    data_files,
    count_files_containing,
    make_df,
    make_raw_df,
    raw_row,
    privacy_request_row,
    siren_of,
    count_values,
)
from tests.sessions import NO_COALESCE_SETTINGS, new_isolated_session

ROWS = [raw_row(1, statut_diffusion=status) for status in ("O", "P", None)] + [
    raw_row(2, mois=2)
]


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, ROWS))
    return warehouse


@pytest.fixture
def requests(spark):
    return lambda *rows: records_to_df(spark, rows, schemas.PRIVACY_REQUESTS)


def test_erase_unit_redacts_rows_returns_status_and_writes_audit_log(loaded):
    other_month_files = data_files(f"{loaded.raw.path}/batch=0/yyyymm=202602")
    messages = [
        erasure.erase_unit(loaded, siren_of(1), "courrier", "someone") for _ in range(2)
    ]
    assert messages == [
        "SIREN 000000001 anonymise (1 ligne(s))",
        "SIREN 000000001 introuvable ou deja anonymise",
    ]
    assert count_values(
        loaded.raw.rows(), "statut_diffusion", "code_postal"
    ) == Counter([("P", "[EFFACE]"), ("P", "44100"), (None, "44100"), ("O", "44100")])
    audit_df = loaded.audit_log.rows().dropna()
    assert count_values(audit_df, "log_id", "statut") == Counter(
        [(1, "SUCCES"), (2, "PARTIEL")]
    )
    assert other_month_files < data_files(loaded.raw.path)


def test_erasure_rewrites_only_affected_shard(spark, warehouse):
    num_tasks = TASKS_PER_SHARD + 1
    units_df = spark.range(num_tasks, numPartitions=num_tasks)
    units_df = units_df.selectExpr(
        "format_string('%09d', id) AS siren", "'O' AS statut_diffusion"
    )
    warehouse.raw.append(
        units_df.unionByName(make_raw_df(spark, []), allowMissingColumns=True)
    )
    files_before = data_files(warehouse.raw.path)
    assert "(1 ligne(s))" in erasure.erase_unit(
        warehouse, siren_of(num_tasks - 1), None, None
    )
    assert len(files_before - data_files(warehouse.raw.path)) == 1
    assert warehouse.raw.rows().count() == num_tasks


def test_requests_are_processed_once_with_sequential_log_ids(spark, loaded, requests):
    loaded.audit_log.append(
        records_to_df(spark, [{"log_id": 40, "action": "AUTRE"}], schemas.AUDIT_LOG)
    )
    erasure.process_erasure_requests(
        loaded,
        requests(
            privacy_request_row(7, unit=1), privacy_request_row(8, unit=2, kind="ACCES")
        ),
    )
    second_batch_df = requests(
        privacy_request_row(7, unit=1), privacy_request_row(9, unit=None)
    )
    processed_df = erasure.process_erasure_requests(
        loaded, second_batch_df, operator="officer"
    )
    assert count_values(processed_df, "request_id", "log_id", "effectue_par") == {
        (9, 42, "officer"): 1
    }
    assert erasure.process_erasure_requests(loaded, second_batch_df).isEmpty()
    assert count_values(loaded.audit_log.rows(), "log_id") == Counter([40, 41, 42])


def test_custom_policy_erases_additional_rows_and_columns(loaded, requests):
    policy = erasure.ErasurePolicy(columns=["commune"], include_null_status=True)
    erasure.process_erasure_requests(
        loaded, requests(privacy_request_row(1, unit=1)), policy=policy
    )
    assert count_values(loaded.raw.rows(), "commune") == {
        "[EFFACE]": 2,
        "BOURG-FICTIF": 2,
    }


def test_propagation_preserves_load_times_and_is_idempotent(spark, warehouse, requests):
    fact = warehouse.fact
    requests_df = requests(
        privacy_request_row(1, unit=1), privacy_request_row(2, unit=1)
    )
    build_fact(fact, make_raw_df(spark, ROWS))
    load_times = count_values(fact.read(), LOAD_TIME_COLUMN)
    assert erasure.propagate_erasures(fact, requests_df) == 3
    files_before = data_files(fact.path)
    assert erasure.propagate_erasures(fact, requests_df) == 0
    assert data_files(fact.path) == files_before
    assert count_values(fact.read(), LOAD_TIME_COLUMN) == load_times
    assert set(get_pii_columns(fact.read())) == set(PII_COLUMNS)


def test_erasure_removes_name_from_all_warehouse_files(spark, warehouse):
    warehouse.raw.append(
        make_raw_df(spark, [raw_row(1), raw_row(1, file_id=2), raw_row(2)])
    )
    build_fact(warehouse.fact, warehouse.raw.rows())
    merge_corrections(warehouse.current_fact, warehouse.raw.rows())
    remove_files(warehouse, make_df(spark, "file_id long", [(2,)]))
    schema = "file_id long, row_no long, siren string, name string, mois string"
    invalid_df = make_df(spark, schema, [(3, 1, siren_of(1), "FIRME 1", "juin")])
    load_deliveries(warehouse, conform_deliveries({"text": invalid_df}))
    build_fact(warehouse.fact, warehouse.raw.rows(), full_refresh=True)

    assert count_files_containing(warehouse.root, "FIRME 1") == 6
    erasure.erase_unit(warehouse, siren_of(1), None, None)
    assert [
        count_files_containing(warehouse.root, f"FIRME {unit}") for unit in (1, 2)
    ] == [0, 4]


def test_erasure_persists_after_restore_load_merge_and_rollback(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, [raw_row(1, file_id=2), raw_row(2)]))
    for _ in range(2):
        build_fact(warehouse.fact, warehouse.raw.rows(), full_refresh=True)
    remove_files(warehouse, make_df(spark, "file_id long", [(2,)]))
    erasure.erase_unit(warehouse, siren_of(1), None, None)

    assert restore_files(warehouse) == 1
    external_rows = [raw_row(1, file_id=3, removed_at=datetime(2026, 1, 1))]
    restore_rows(warehouse, records_to_df(spark, external_rows, schemas.REMOVED_ROWS))
    warehouse.fact.roll_back()
    delivery_df = make_raw_df(spark, [raw_row(1, file_id=4, mois=2)]).selectExpr(
        "*", "1L AS row_no"
    )
    merge_deliveries(
        warehouse,
        {"good": delivery_df, "bad": delivery_df.withColumn("mois", F.lit("?"))},
    )
    assert [table.rows().count() for table in (warehouse.raw, warehouse.fact)] == [4, 3]
    assert (
        '"commune":"BOURG-FICTIF"'
        in warehouse.rejected_rows.rows().first().delivered_values
    )
    assert count_files_containing(warehouse.root, "FIRME 1") == 0


@pytest.mark.parametrize("own_root", [True, False])
def test_full_refresh_job_keeps_restricted_rows_erased(spark, loaded, own_root):
    erasure.erase_unit(loaded, siren_of(1), None, None)
    refreshed_df = fact_full_refresh(
        spark, loaded.root, loaded.root if own_root else None
    )
    assert count_values(refreshed_df, "denomination") == {"[EFFACE]": 3, "FIRME 2": 1}


def test_opted_out_unit_row_count_includes_all_years(spark):
    rows = [
        raw_row(1),
        raw_row(1, annee=1899),
        raw_row(1, annee=2206),
        raw_row(1, commune=None),
    ]
    rows += [raw_row(1, mois=2, statut_diffusion="P"), raw_row(2, mois=3)]
    rows += [
        raw_row(2, statut_diffusion="P"),
        raw_row(2, annee=2206, statut_diffusion="P"),
    ]
    opted_out_df = exposure.find_opted_out_units_in_mart(
        build_staging(make_raw_df(spark, rows))
    )
    assert count_values(opted_out_df) == {(siren_of(1), "2026-01", "2026-02", 3): 1}


def test_reidentification_risk_counts_establishments_in_small_groups(spark):
    rows = [
        raw_row(n, activite_principale_etab=code) for n, code in enumerate("AAAAABBC")
    ]
    rows += [rows[-1], raw_row(9, activite_principale_etab="C", statut_diffusion="P")]
    risk_df = exposure.compute_reidentification_risk(
        exposure.pseudonymised_fact(make_raw_df(spark, rows))
    )
    assert count_values(risk_df) == {("2026-01", 8, 1, 3, 37.5): 1}


def test_audit_log_is_sorted_newest_first(spark, tmp_path):
    days = {1: 2, 2: None, 3: 1, 4: 2, 5: 3}
    entries = [
        {"log_id": n, "effectue_le": day and datetime(2026, 1, day)}
        for n, day in days.items()
    ]
    append_parquet_file(tmp_path / "audit_log.parquet", entries, schemas.AUDIT_LOG)
    rows = jobs.audit_log_newest_first(
        new_isolated_session(spark, NO_COALESCE_SETTINGS), tmp_path
    ).collect()
    assert [(row.entry_no, row.log_id) for row in rows] == list(
        enumerate([2, 5, 4, 1, 3], 1)
    )


def test_rebuild_does_not_reintroduce_pii_retained_in_raw_table(loaded):
    erasure.erase_unit(loaded, siren_of(1), None, None)
    Build.of(loaded, RUN_DATE).store_fact()
    assert count_values(loaded.fact.read(), "denomination") == {
        "[EFFACE]": 3,
        "FIRME 2": 1,
    }
    report_df = repair_months(
        loaded.fact, loaded.raw.rows(), erasure.get_fact_model_with_erasures(loaded)
    )
    assert count_values(report_df, "reloaded") == {False: 2}


def test_triage_matches_malformed_siren_to_unit(spark, requests):
    input_sirens = ["000000001", "000 000 002", "2", "3", "0000000002", None]
    requested_at = datetime(2026, 1, 31)
    request_rows = [
        privacy_request_row(n, None, siren=siren, requested_at=requested_at)
        for n, siren in enumerate(input_sirens)
    ]
    triaged_df = triage_requests(
        requests(*request_rows), make_raw_df(spark, ROWS), datetime(2026, 3, 1).date()
    )
    assert count_values(
        triaged_df, "finding", "matched_siren", "raw_rows", "overdue"
    ) == {
        ("found", siren_of(1), 3, True): 1,
        ("misspelt", siren_of(2), 1, True): 2,
        ("unknown", None, 0, True): 3,
    }


def test_export_files_tag_or_omit_pii_columns(spark, data_root, warehouse):
    jobs.pii_masked_export(spark, data_root / "sf0.001", warehouse.root)
    masked_df = spark.read.parquet(warehouse.table("masked_establishments").path)
    assert {"siren", "denomination_unite_legale"} <= set(get_pii_columns(masked_df))

    jobs.fact_pseudonymised_export(spark, data_root / "sf0.001", warehouse.root)
    pseudonymised_df = spark.read.parquet(warehouse.table("pseudonymised_fact").path)
    assert not set(pseudonymised_df.columns) & set(PII_COLUMNS)


def test_erasure_rewrites_affected_snapshot_export_partitions(spark, warehouse):
    rows = [
        raw_row(1),
        raw_row(1, annee=None),
        raw_row(3, annee=None),
        raw_row(2, mois=2),
    ]
    warehouse.raw.append(make_raw_df(spark, rows))
    export_snapshots(warehouse.raw.rows(), warehouse)
    export_table = get_snapshot_export_table(warehouse)
    other_month_files = data_files(f"{export_table.path}/year=2026/month=2")

    erasure.erase_unit(warehouse, siren_of(1), None, None)
    assert not count_files_containing(warehouse.root, "FIRME 1")
    assert other_month_files and other_month_files <= data_files(export_table.path)
    assert count_values(
        export_table.read(), "annee", "denomination_unite_legale"
    ) == dict.fromkeys(
        [(2026, "[EFFACE]"), (None, "[EFFACE]"), (None, "FIRME 3"), (2026, "FIRME 2")],
        1,
    )
