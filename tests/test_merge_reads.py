"""Tests that a delivery merge computes its months, latest records and updates only once."""

from collections import Counter

import pytest
from pyspark.sql.types import StructField, StructType

from regsnap import schemas
from regsnap.operators.merge import keep_latest_in_slices, overwrite_keys
from regsnap.plans.models import cycle
from regsnap.plans.models.fact import build_fact
from regsnap.sources.frames import records_to_df
from regsnap.sources.tables import SHARD
from regsnap.sources.warehouse import Warehouse
from tests.made_up import data_files, make_df, make_raw_df, raw_row, count_values
from tests.reads import with_read_counter
from tests.sessions import LARGE_DATA_SETTINGS, new_isolated_session

DELIVERY_SCHEMA = StructType([*schemas.RAW, StructField("row_no", schemas.LONG)])

# Synthetic test data: duplicate keys, nulls and deliberate typos in the snapshot month.
STORED_ROWS = [
    raw_row(1),
    raw_row(1),
    raw_row(2, siren=None),
    raw_row(3, annee=2206),
    raw_row(4),
]
INVALID_ROWS = [
    raw_row(5, annee=None),
    raw_row(6, mois=13),
    raw_row(7, mois=2, siret=None),
]


@pytest.fixture
def deliver(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, STORED_ROWS))
    build_fact(warehouse.fact, warehouse.raw.rows())

    def merge_as_one_file(rows: list[dict]) -> None:
        records = [
            row | {"file_id": 7, "row_no": n, "region": str(n)}
            for n, row in enumerate(rows)
        ]
        cycle.merge_deliveries(
            warehouse, {"typed": records_to_df(spark, records, DELIVERY_SCHEMA)}
        )

    return merge_as_one_file


def test_latest_records_are_computed_once(warehouse, deliver, monkeypatch):
    read_counters = []

    def keep_latest_spy(*args):
        latest_df, read_counter = with_read_counter(keep_latest_in_slices(*args))
        read_counters.append(read_counter)
        return latest_df

    monkeypatch.setattr(cycle, "keep_latest_in_slices", keep_latest_spy)
    rows = [*STORED_ROWS[:4], raw_row(1, mois=3), *INVALID_ROWS]
    deliver(rows)
    assert count_values(warehouse.fact.rows(), "region") == Counter(
        [*"11234", "Fictive"]
    )
    assert count_values(warehouse.corrections.rows(), "merge_action") == {
        "updated": 3,
        "inserted": 1,
    }
    assert warehouse.raw.rows().count() == len(STORED_ROWS) + len(rows)
    files_before = data_files(warehouse.root)
    deliver(rows)
    assert data_files(warehouse.root) == files_before
    assert [read_counter.value for read_counter in read_counters] == [4]


@pytest.mark.parametrize("rows", [[], INVALID_ROWS])
def test_delivery_without_valid_rows_leaves_fact_table_unchanged(
    warehouse, deliver, rows
):
    files_before = data_files(warehouse.fact.path)
    deliver(rows)
    assert warehouse.raw.batches() == 1 + bool(rows)
    assert warehouse.raw.rows().count() == len(STORED_ROWS) + len(rows)
    assert data_files(warehouse.fact.path) == files_before


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_updates_and_update_keys_share_one_scan(spark, tmp_path, settings):
    session = new_isolated_session(spark, settings)
    schema = "key string, note string, part string"
    table = Warehouse(session, tmp_path).table("things", "part", SHARD)
    table.replace(make_df(session, schema, [(key, "old", "p") for key in "aab"]))
    updated = ("a", None, "p")
    inserted = ("c", "new", None)
    changes = [(*updated, "updated"), (*inserted, "inserted")]
    batch_df, read_counter = with_read_counter(
        make_df(session, f"{schema}, merge_action string", changes)
    )
    overwrite_keys(table, batch_df, "key")
    assert count_values(table.rows()) == Counter(
        [updated, updated, ("b", "old", "p"), inserted]
    )
    # The other three scans compute the new shards' sizes, determine their names and write them.
    assert read_counter.value == 4 * len(changes)
