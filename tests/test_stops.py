"""Tests that jobs that modify tables recover from any crash without data loss or duplicates."""

from collections import Counter
from datetime import datetime
from functools import partial

import pytest

from regsnap import schemas
from regsnap.operators.merge import MergeRules, merge
from regsnap.plans.ingestion.undo import undo_hollow_loads
from regsnap.plans.models.build import Build
from regsnap.plans.models.cycle import run_load_cycle, merge_deliveries
from regsnap.plans.models.fact import (
    build_fact,
    get_daily_fact_table,
    fact_rows,
    merge_corrections,
    reload_late_months,
)
from regsnap.plans.models.staging import publish_staging_view
from regsnap.plans.privacy.erasure import process_erasure_requests
from regsnap.settings import RUN_DATE
from regsnap.sources.dataset import stream_table
from regsnap.sources.frames import records_to_df
from regsnap.sources.tables import SHARD, IdempotencyKey
from regsnap.sources.warehouse import MONTH_LABEL
from regsnap.streaming.aggregates import count_communes
from regsnap.streaming.fact import increment_fact, increment_report
from regsnap.streaming.ingestion import load_landing_folder, load_notified_files
from regsnap.streaming.privacy import process_erasure_stream
from regsnap.streaming.repeats import deduplicate_stream
from tests.made_up import (
    NULL_ATTRIBUTES,
    append_parquet_file,
    count_files_containing,
    make_df,
    make_raw_df,
    raw_row,
    privacy_request_row,
    siren_of,
    count_values,
)
from tests.stops import assert_survives_every_stop

LATE_LOAD_METADATA = {"file_id": 2, "loaded_at": datetime(2026, 5, 1)}
EARLY_ROWS = [raw_row(1), raw_row(2), raw_row(1, mois=2)]
LATE_ROWS = [raw_row(3, mois=month, **LATE_LOAD_METADATA) for month in (1, 2, 3, 4)]


@pytest.fixture
def survives(spark, tmp_path):
    return partial(assert_survives_every_stop, spark, tmp_path)


@pytest.fixture
def early_fact(spark):
    return lambda warehouse: build_fact(warehouse.fact, make_raw_df(spark, EARLY_ROWS))


@pytest.fixture
def early_raw(spark):
    return lambda warehouse: warehouse.raw.append(make_raw_df(spark, EARLY_ROWS))


@pytest.fixture
def stream_of(spark, tmp_path):
    def make_stream(table_name: str, rows: list[dict], schema=schemas.RAW):
        append_parquet_file(tmp_path / f"{table_name}.parquet", rows, schema)
        return stream_table(spark, tmp_path, table_name)

    return make_stream


@pytest.fixture
def deliveries(spark):
    schema = "file_id long, row_no long, siret string, annee string, mois string"
    rows = [(7, 1, "0" * 14, "2026", "3"), (7, 2, "1" * 14, "2026", "mars")]
    return {"text": make_df(spark, schema, rows)}


def nothing(_):
    pass


def fact_months(warehouse):
    return count_values(warehouse.fact.read(), MONTH_LABEL)


def test_full_refresh(spark, survives, early_fact):
    def job(warehouse):
        build_fact(warehouse.fact, make_raw_df(spark, LATE_ROWS[2:]), full_refresh=True)

    def assert_refresh_is_atomic(warehouse):
        on_disk_counts = count_values(
            spark.read.parquet(warehouse.fact.path), "mois_snapshot"
        )
        assert on_disk_counts == count_values(warehouse.fact.read(), "mois_snapshot")
        assert on_disk_counts in ({1: 2, 2: 1}, {3: 1, 4: 1})

    month_counts = survives(early_fact, job, fact_months, assert_refresh_is_atomic)
    assert month_counts == {"2026-03": 1, "2026-04": 1}


def test_view_matches_table_after_interrupted_append(spark, survives, early_raw):
    def job(warehouse):
        warehouse.raw.append(make_raw_df(spark, LATE_ROWS), IdempotencyKey("test", 0))

    def check_row_count(warehouse):
        view_df = publish_staging_view(spark.newSession(), warehouse.raw.path)
        assert view_df.count() == warehouse.raw.rows().count() in (3, 7)
        return view_df.count()

    assert survives(early_raw, job, check_row_count, check_row_count) == 7


def test_nightly_build_records_one_run_per_logged_build(survives, early_raw):
    def job(warehouse):
        Build(warehouse, warehouse.raw.rows(), RUN_DATE).run(["raw"])

    def count_results_per_build(warehouse):
        return warehouse.test_history.rows().count() / warehouse.build_log.batches()

    assert survives(early_raw, job, count_results_per_build) == 7


def test_interrupted_erasure_leaves_no_copies_missed_by_later_erasure(
    spark, survives, early_raw
):
    def make_erasure_job(unit):
        requests_df = records_to_df(
            spark, [privacy_request_row(unit, unit)], schemas.PRIVACY_REQUESTS
        )
        return lambda warehouse: process_erasure_requests(warehouse, requests_df)

    def erase_and_count_pii_files(warehouse):
        make_erasure_job(2)(warehouse)
        return count_files_containing(warehouse.root, "FIRME")

    assert survives(early_raw, make_erasure_job(1), erase_and_count_pii_files) == 0


def test_incremental_run_with_dropped_column(spark, survives, early_fact):
    def job(warehouse):
        raw_df = make_raw_df(spark, EARLY_ROWS + LATE_ROWS)
        build_fact(warehouse.fact, raw_df, lambda df: fact_rows(df).drop("region"))

    month_counts = survives(early_fact, job, fact_months)
    assert month_counts == {"2026-01": 2, "2026-02": 1, "2026-03": 1, "2026-04": 1}


def test_month_reload(spark, survives, early_fact):
    def job(warehouse):
        raw_df = make_raw_df(spark, EARLY_ROWS + LATE_ROWS)
        reload_late_months(warehouse.fact, raw_df, LATE_LOAD_METADATA["loaded_at"])

    assert survives(early_fact, job, fact_months) == {"2026-01": 3, "2026-02": 2}


def test_merge(spark, survives):
    def make_merge_job(rows):
        return lambda warehouse: merge_corrections(
            warehouse.current_fact, make_raw_df(spark, rows)
        )

    def read_state(warehouse):
        return count_values(
            warehouse.current_fact.read(), "siren", "mois_snapshot", "file_id"
        )

    batch = [raw_row(1, **LATE_LOAD_METADATA), raw_row(1, mois=3, **LATE_LOAD_METADATA)]
    siren_1, siren_2 = siren_of(1), siren_of(2)
    expected = Counter(
        [(siren_1, 1, 2), (siren_2, 1, 1), (siren_1, 2, 1), (siren_1, 3, 2)]
    )
    assert (
        survives(make_merge_job(EARLY_ROWS), make_merge_job(batch), read_state)
        == expected
    )


def test_merge_with_dropped_column(spark, survives):
    df = make_df(
        spark, "key int, note string, part string", [(n, "old", "p") for n in range(3)]
    )

    def get_table(warehouse):
        return warehouse.table("things", "part", SHARD)

    def prepare(warehouse):
        for key in (0, 1):
            merge(get_table(warehouse), df.filter(df.key == key), MergeRules(["key"]))

    def job(warehouse):
        merge(
            get_table(warehouse),
            df.filter(df.key > 0).drop("note"),
            MergeRules(["key"]),
        )

    def read_state(warehouse):
        return count_values(get_table(warehouse).read().drop(SHARD))

    assert survives(prepare, job, read_state) == Counter([(0, "p"), (1, "p"), (2, "p")])


def test_load_rollback(spark, survives):
    def prepare(warehouse):
        null_rows = [
            raw_row(5, mois=month, **NULL_ATTRIBUTES, **LATE_LOAD_METADATA)
            for month in (1, 9)
        ]
        warehouse.raw.append(make_raw_df(spark, EARLY_ROWS + null_rows))

    def read_state(warehouse):
        return [
            count_values(table.rows(), "file_id")
            for table in (warehouse.raw, warehouse.removed_rows)
        ]

    assert survives(prepare, undo_hollow_loads, read_state) == [{1: 3}, {2: 2}]


def test_monthly_cycle(survives, early_raw, early_fact, deliveries):
    def prepare(warehouse):
        early_raw(warehouse)
        early_fact(warehouse)

    reports = {}

    def job(warehouse):
        reports[warehouse.root] = sorted(
            count_values(run_load_cycle(warehouse, deliveries, RUN_DATE))
        )

    def read_state(warehouse):
        tables = (
            warehouse.raw,
            warehouse.rejected_rows,
            warehouse.fact,
            warehouse.mart,
        )
        return [table.read().count() for table in tables], reports[warehouse.root][-1]

    assert survives(prepare, job, read_state) == (
        [4, 1, 4, 2],
        ("2026-03", 1, 0, 1, 0, 0),
    )


def test_merge_deliveries(spark, survives):
    delivery_df = make_raw_df(
        spark, [raw_row(unit, file_id=7, region="new") for unit in (1, 3)]
    )

    def prepare(warehouse):
        warehouse.raw.append(make_raw_df(spark, EARLY_ROWS[:2] * 2))
        build_fact(warehouse.fact, warehouse.raw.rows())

    def read_state(warehouse):
        actions = count_values(warehouse.corrections.rows(), "merge_action")
        return (
            warehouse.raw.rows().count(),
            count_values(warehouse.fact.rows(), "region"),
            actions,
        )

    job = partial(
        merge_deliveries,
        deliveries={"typed": delivery_df.selectExpr("*", "1L AS row_no")},
    )
    expected = 6, {"Fictive": 2, "new": 3}, {"updated": 1, "inserted": 1}
    assert survives(prepare, job, read_state) == expected


def test_erasure_stream(survives, early_raw, stream_of):
    request_rows = [privacy_request_row(1, unit=1), privacy_request_row(2, unit=1)]
    request_stream = stream_of(
        "privacy_requests", request_rows, schemas.PRIVACY_REQUESTS
    )

    def job(warehouse):
        process_erasure_stream(request_stream, warehouse).awaitTermination()

    def read_state(warehouse):
        audit_entries = count_values(
            warehouse.audit_log.rows(), "log_id", "nb_lignes_modifiees"
        )
        return count_values(warehouse.raw.rows(), "code_postal"), audit_entries

    postcodes, audit_entries = survives(early_raw, job, read_state)
    assert postcodes == {"[EFFACE]": 2, "44100": 1}
    assert audit_entries == Counter([(1, 2), (2, 0)])


def load_outcome(warehouse):
    history = count_values(
        warehouse.load_history.rows(), "outcome", "rows_loaded", "rows_rejected"
    )
    return warehouse.raw.rows().count(), warehouse.rejected_rows.rows().count(), history


def test_notified_files_stream(survives, early_raw, stream_of, deliveries):
    event = {"event_id": 1, "file_id": 7, "event_name": "created"}
    event_stream = stream_of("file_events", [event], schemas.FILE_EVENTS)

    def job(warehouse):
        load_notified_files(
            event_stream, lambda: deliveries, warehouse
        ).awaitTermination()

    assert survives(early_raw, job, load_outcome) == (
        4,
        1,
        {("partially_loaded", 1, 1): 1},
    )


def test_landing_folder_stream(survives, tmp_path, deliveries):
    deliveries["text"].write.parquet(str(tmp_path / "landing"))

    def job(warehouse):
        load_landing_folder(tmp_path / "landing", warehouse).awaitTermination()

    assert survives(nothing, job, load_outcome) == (
        1,
        1,
        {("partially_loaded", 1, 1): 1},
    )


def test_daily_increment_stream(survives, stream_of):
    raw_stream = stream_of("raw_etablissements", EARLY_ROWS + LATE_ROWS[1:3])

    def job(warehouse):
        increment_fact(raw_stream, warehouse).awaitTermination()

    def read_state(warehouse):
        missed = count_values(increment_report(warehouse), MONTH_LABEL, "rows_missed")
        return get_daily_fact_table(warehouse).rows().count(), missed

    expected_missed = Counter([("2026-01", 0), ("2026-02", 1), ("2026-03", 0)])
    assert survives(nothing, job, read_state) == (4, expected_missed)


def test_aggregation_and_deduplication_streams(survives, stream_of):
    raw_stream = stream_of("raw_etablissements", EARLY_ROWS * 2)

    def job(warehouse):
        count_communes(raw_stream, warehouse).awaitTermination()
        deduplicate_stream(raw_stream, warehouse).awaitTermination()

    def read_state(warehouse):
        counts = count_values(
            warehouse.commune_counts.read(), "mois", "nb_etablissements"
        )
        return counts, warehouse.distinct_rows.rows().count()

    assert survives(nothing, job, read_state) == (Counter([(1, 4), (2, 2)]), 3)
