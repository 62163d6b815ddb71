"""Tests for batch ingestion, the landing folder and load rollback. Corrupt files are synthetic."""

import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regsnap.functions.dates import utc_now
from regsnap.plans.ingestion import compaction, jobs, undo
from regsnap.plans.ingestion.export import export_snapshots
from regsnap.plans.privacy.erasure import erase_unit
from regsnap.schemas import SOURCE_COLUMNS
from regsnap.sources.landing import group_by_schema
from regsnap.sources.warehouse import Warehouse
from regsnap.streaming.ingestion import load_landing_folder
from tests.made_up import (
    data_files,
    count_files_containing,
    make_df,
    make_raw_df,
    raw_row,
    siren_of,
    count_values,
)
from tests.sessions import new_isolated_session


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_delivery(path: Path, **columns) -> Path:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def load(landing: Path, warehouse: Warehouse, **options) -> dict[str, tuple]:
    """Ingest the landing folder and return (outcome, rows loaded, rows rejected) by file stem."""
    load_landing_folder(landing, warehouse, **options).awaitTermination()
    history = warehouse.load_history.rows().collect()
    assert len(history) == len({entry.file_id for entry in history})
    return {
        Path(e.file_path).stem: (e.outcome, e.rows_loaded, e.rows_rejected)
        for e in history
    }


def test_batch_ingestion_is_idempotent(spark, awkward_dir, warehouse):
    assert jobs.ingest_deliveries_batch(spark, awkward_dir, warehouse.root).count() > 0
    files_before = data_files(warehouse.root)
    assert jobs.ingest_deliveries_batch(spark, awkward_dir, warehouse.root).isEmpty()
    assert data_files(warehouse.root) == files_before


def test_loads_mixed_schemas_and_reports_invalid_files(landing, warehouse):
    write_delivery(
        landing / "upper.parquet", MOIS=[1], SIRET=["a"], COMMUNE=pa.nulls(1)
    )
    write_delivery(
        landing / "sub folder" / "a+b %20é.parquet",
        siret=["b", "c"],
        mois=[" 2", "deux"],
    )
    write_delivery(landing / "hopeless.parquet", annee=[2**40])
    write_delivery(landing / "bare.parquet", siret=pa.array([], pa.string()))
    write_delivery(landing / "ambiguous.parquet", siret=["x"], SIRET=["y"])
    (landing / "junk.parquet").write_text("not a Parquet file")
    (landing / "zero b+tes.parquet").touch()
    landing_files = data_files(landing)

    assert load(landing, warehouse) == {
        "upper": ("loaded", 1, 0),
        "a+b %20é": ("partially_loaded", 1, 1),
        "hopeless": ("load_failed", 0, 1),
        "bare": ("empty", 0, 0),
        "ambiguous": ("unreadable", 0, 0),
        "junk": ("unreadable", 0, 0),
        "zero b+tes": ("unreadable", 0, 0),
    }
    assert count_values(warehouse.raw.rows(), "siret", "mois") == Counter(
        [("a", 1), ("b", 2)]
    )
    rejected = count_values(warehouse.rejected_rows.rows(), "bad_value", "row_no")
    assert rejected == Counter([("deux", 2), (str(2**40), 1)])
    assert data_files(landing) == landing_files


def test_corrupt_file_with_valid_footer_does_not_block_other_files(landing, warehouse):
    sirets = [f"{number:014d}" for number in range(500)]
    write_delivery(landing / "sound.parquet", siret=sirets)
    corrupt_file = write_delivery(landing / "torn.parquet", siret=sirets)
    content = corrupt_file.read_bytes()
    corrupt_file.write_bytes(content[:4] + b"\xff" * 200 + content[204:])
    assert load(landing, warehouse) == {
        "sound": ("loaded", 500, 0),
        "torn": ("unreadable", 0, 0),
    }
    assert warehouse.raw.rows().count() == 500


def test_many_files_are_grouped_and_loaded_in_batches(landing, warehouse):
    for number in range(36):
        write_delivery(
            landing / f"{number}.parquet", mois=[number if number % 2 else str(number)]
        )
    load(landing, warehouse, files_per_batch=34)
    assert count_values(warehouse.raw.rows(), "mois") == Counter(range(36))
    assert warehouse.raw.batches() == 2


def test_files_are_loaded_exactly_once_even_without_checkpoint(
    spark, landing, warehouse, tmp_path
):
    write_delivery(landing / "first.parquet", siret=["a"])
    load(landing, warehouse)
    write_delivery(landing / "second.parquet", siret=["b"])
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    warehouse_copy = Warehouse(
        spark,
        shutil.copytree(warehouse.root, tmp_path / "moved", ignore=ignore_checkpoints),
    )
    for target in (warehouse, warehouse_copy):
        load(landing, target)
        assert count_values(target.raw.rows(), "siret") == {"a": 1, "b": 1}


def test_ingestion_applies_existing_erasures(landing, warehouse):
    erase_unit(warehouse, siren_of(1), "courrier", None)
    sirens = [siren_of(1), siren_of(2)]
    write_delivery(
        landing / "new.parquet",
        siren=sirens,
        statut_diffusion="OO",
        code_postal=["44100"] * 2,
    )
    load(landing, warehouse)
    assert count_values(warehouse.raw.rows(), "code_postal") == {
        "[EFFACE]": 1,
        "44100": 1,
    }


def test_export_round_trip_preserves_rows(spark, warehouse, tmp_path):
    rows = [
        raw_row(),
        raw_row(),
        raw_row(2, mois=None),
        raw_row(3, annee=0, date_creation_ul=None),
    ]
    raw_df = make_raw_df(spark, rows)
    for _ in range(2):
        export_snapshots(raw_df, Warehouse(spark, tmp_path / "export"))
    file = pq.ParquetFile(
        min(data_files(tmp_path / "export/snapshots/year=2026/month=1"))
    )
    assert file.schema_arrow.field("date_creation_ul").type == pa.date32()
    assert file.metadata.row_group(0).column(0).compression == "SNAPPY"

    load(tmp_path / "export/snapshots", warehouse)
    assert count_values(warehouse.raw.rows(), *SOURCE_COLUMNS) == count_values(
        raw_df, *SOURCE_COLUMNS
    )
    assert count_values(warehouse.raw.rows_by_month()) == count_values(
        warehouse.raw.rows()
    )


def test_removed_files_can_be_restored(spark, warehouse):
    raw_df = make_raw_df(
        spark, [raw_row(file_id=number, mois=number) for number in (1, 2, 2)]
    )
    warehouse.raw.append(raw_df)
    file_ids_df = make_df(spark, "file_id long", [(2,)])
    assert [undo.remove_files(warehouse, file_ids_df) for _ in range(2)] == [2, 0]
    assert count_values(warehouse.raw.rows(), "file_id") == {1: 1}
    assert undo.restore_files(warehouse, file_ids_df) == 2
    assert count_values(warehouse.raw.rows()) == count_values(raw_df)
    assert warehouse.removed_rows.rows().isEmpty()


def test_groups_files_by_schema_on_any_file_system(spark, landing):
    session = new_isolated_session(
        spark, {"fs.viewfs.mounttable.depot.link./in": landing.as_uri()}
    )
    paths = [
        write_delivery(landing / f"{n}.parquet", mois=[n or "0"]) for n in range(13)
    ]
    groups = group_by_schema(
        session, [f"viewfs://depot/in/{path.name}" for path in paths]
    )
    assert sorted(map(len, groups)) == [1, 12]


def test_purge_deletes_removed_rows_only_after_retention_period(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, [raw_row(1), raw_row(2, file_id=2)]))
    undo.remove_files(warehouse, make_df(spark, "file_id long", [(2,)]))

    def purge(days_later: int) -> list:
        run_date = utc_now().date() + timedelta(days_later)
        report_df = undo.purge_removed_rows(
            warehouse.removed_rows, warehouse.raw.rows(), run_date
        )
        return [
            *count_values(report_df, "rows_purged", "state"),
            count_files_containing(warehouse.root, "FIRME 2"),
        ]

    assert [purge(6), purge(8), purge(8)] == [
        [(0, "recoverable"), 1],
        [(1, "gone"), 0],
        [0],
    ]


def test_restore_is_idempotent_and_limited_to_selected_files(
    spark, awkward_dir, warehouse
):
    restored_df = jobs.raw_restore_files(spark, awkward_dir, warehouse.root, files=[41])
    assert {40, 41} & set(count_values(restored_df, "file_id")) == {41}
    files_before = data_files(warehouse.root)
    jobs.raw_restore_files(spark, awkward_dir, warehouse.root, files=[41])
    assert data_files(warehouse.root) == files_before


def test_compaction_merges_files_across_loads_and_is_idempotent(spark, warehouse):
    months = [{"mois": 1}, {"mois": 2}, {"mois": None}, {"annee": -1}]
    for load_no in range(6):
        rows = [
            raw_row(unit, file_id=load_no, **month)
            for unit in range(50)
            for month in months
        ]
        warehouse.raw.append(
            make_raw_df(spark, rows + [raw_row(mois=3)] * (load_no == 2))
        )
    rows_before = count_values(warehouse.raw.rows())
    max_file_bytes = max(file.stat().st_size for file in data_files(warehouse.root))

    compaction.compact(warehouse.raw, target_bytes=3 * max_file_bytes)
    assert count_values(warehouse.raw.rows()) == rows_before
    assert spark.read.parquet(warehouse.raw.path).count() == rows_before.total()
    compacted_files = data_files(warehouse.root)
    assert (
        len(compacted_files) == compaction.list_data_files(warehouse.raw).count() == 5
    )
    compaction.compact(warehouse.raw, target_bytes=3 * max_file_bytes)
    assert data_files(warehouse.root) == compacted_files
