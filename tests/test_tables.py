"""Tests for table storage and the update, delete and merge operations."""

import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regsnap.operators.lookup import Lookup
from regsnap.operators.merge import (
    DuplicateKeyError,
    DuplicatePolicy,
    MergeRules,
    keep_latest,
    merge,
)
from regsnap.operators.update import delete_keys, update_where
from regsnap.sources.scratch import get_shared_folder
from regsnap.sources.tables import SHARD, IdempotencyKey
from regsnap.sources.warehouse import Warehouse
from tests.made_up import data_files, make_df, count_values
from tests.query_plans import plan_lines, explain_plan
from tests.sessions import (
    LARGE_DATA_SETTINGS,
    NO_COALESCE_SETTINGS,
    new_isolated_session,
)

SCHEMA = "key string, version int, note string, part string"
STORED_ROWS = [("a", 1, "old", "p"), ("b", 1, "old", "p"), ("c", 1, "old", "q")]
VERSION_MERGE_RULES = MergeRules(["key"], recency=["version"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("things", "part")
    table.replace(rows(*STORED_ROWS))
    return table


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.fact.read()


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_warehouse_root_allows_glob_characters(spark, tmp_path, rows):
    stored_df = Warehouse(spark, tmp_path / "a b[1]{2}*").store(
        "things", rows(*STORED_ROWS)
    )
    assert count_values(stored_df) == Counter(STORED_ROWS)


def test_append_applies_once_per_idempotency_key(warehouse, rows):
    log = warehouse.log("things", StructType.fromDDL(SCHEMA))
    assert log.rows().isEmpty()
    keys = [
        IdempotencyKey("one", 0),
        IdempotencyKey("one", 0),
        IdempotencyKey("two", 0),
        IdempotencyKey("one", 1),
    ]
    assert [log.append(rows(STORED_ROWS[0]), key) for key in keys] == [0, 0, 1, 2]
    assert (log.rows().count(), log.rows(1).count()) == (3, 1)


def test_partition_and_table_names_reject_path_traversal(warehouse, table, rows):
    with pytest.raises(ValueError, match="not a partition"):
        table.rewrite_partitions(rows(), ["part=../other"])
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("../other")


def test_replace_does_not_overwrite_unmanaged_directory(warehouse, rows):
    unmanaged_file = Path(warehouse.mart.path, "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(FileExistsError):
        warehouse.mart.replace(rows(*STORED_ROWS))
    assert unmanaged_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_update_rewrites_only_affected_partitions_and_leaves_no_temp_files(
    warehouse, table
):
    unchanged_files = data_files(Path(table.path, "part=q"))
    assert update_where(table, F.col("key") == "a", {"note": "new", "key": "z"}) == 1
    assert count_values(table.read()) == Counter(
        [("z", 1, "new", "p"), *STORED_ROWS[1:]]
    )
    assert unchanged_files < data_files(table.path) == data_files(warehouse.root)


def test_update_lists_files_once_and_prunes_partitions(table, rows, monkeypatch):
    edge_cases = [STORED_ROWS[0], (None, 1, "old", "p"), ("a", 1, None, None)]
    table.replace(rows(*STORED_ROWS, *edge_cases))
    for method_name in ("read", "rewrite_partitions"):
        monkeypatch.setattr(table, method_name, Mock(wraps=getattr(table, method_name)))
    key_lookup = Lookup(rows(*edge_cases).select("key").distinct(), "key")
    assert (
        update_where(table, F.col("version") == 1, {"note": "new"}, among=key_lookup)
        == 3
    )
    assert table.read.call_count == 1
    assert "part=p" in plan_lines(
        table.rewrite_partitions.call_args.args[0], "PartitionFilters"
    )
    updated_rows = [("a", 1, "new", part) for part in ("p", "p", None)]
    assert count_values(table.read()) == Counter(
        [*updated_rows, *STORED_ROWS[1:], edge_cases[1]]
    )


def test_update_with_shuffle_writes_one_file_per_partition(spark, tmp_path):
    session = new_isolated_session(spark, LARGE_DATA_SETTINGS | NO_COALESCE_SETTINGS)
    stored_df = make_df(
        session, SCHEMA, [(str(n), 1, "old", part) for n in range(50) for part in "pq"]
    )
    table = Warehouse(session, tmp_path).table("things", "part")
    table.replace(stored_df)
    key_lookup = Lookup(stored_df.select("key").distinct(), "key")
    assert (
        update_where(table, F.col("version") == 1, {"note": "new"}, among=key_lookup)
        == 100
    )
    assert len(data_files(table.path)) == 2


def test_delete_can_empty_partition(spark, table):
    assert (
        delete_keys(
            table, Lookup(make_df(spark, "key string", [("b",), ("c",)]), "key")
        )
        == 2
    )
    assert count_values(table.read()) == {STORED_ROWS[0]: 1}
    assert spark.read.parquet(table.path).count() == 1


def test_merge_upserts_whole_rows(table, rows):
    batch_rows = [
        ("a", 0, None, "p"),
        ("c", 1, "old", "q"),
        ("d", 1, "new", "p"),
        ("e", 1, "new", "r"),
    ]
    unchanged_files = data_files(Path(table.path, "part=q"))
    actions = dict(merge(table, rows(*batch_rows), VERSION_MERGE_RULES).collect())
    assert actions == {"a": "updated", "c": "updated", "d": "inserted", "e": "inserted"}
    assert count_values(table.read()) == Counter([*batch_rows, STORED_ROWS[1]])

    files_after_merge = data_files(table.path)
    merge(table, rows(*batch_rows), VERSION_MERGE_RULES)
    assert unchanged_files < files_after_merge == data_files(table.path)


def test_sharded_merge_rewrites_only_affected_shards(warehouse, rows):
    table = warehouse.table("sharded", "part", SHARD)
    merge(table, rows(*STORED_ROWS), VERSION_MERGE_RULES)
    initial_files = data_files(table.path)
    for version in (1, 2):
        merge(table, rows(("d", version, "new", "p")), VERSION_MERGE_RULES)
    assert count_values(table.read().drop(SHARD)) == Counter(
        [*STORED_ROWS, ("d", 2, "new", "p")]
    )
    assert initial_files < data_files(table.path)

    merge(table, rows(("a", 2, "new", "p")).drop("note"), VERSION_MERGE_RULES)
    expected_rows = [("a", 2, "p"), ("b", 1, "p"), ("c", 1, "q"), ("d", 2, "p")]
    assert count_values(table.read().drop(SHARD)) == Counter(expected_rows)


def test_merge_with_only_newer_ignores_stale_rows(table, rows):
    rules = MergeRules(["key"], recency=["version"], only_newer=True)
    merge(table, rows(("a", 0, "older", "p"), ("b", 2, "newer", "p")), rules)
    assert count_values(table.read(), "note") == {"old": 2, "newer": 1}


@pytest.mark.parametrize(
    ("duplicates", "versions"),
    [(DuplicatePolicy.KEEP_LATEST, [3]), (DuplicatePolicy.KEEP_ALL, [None, 2, 3])],
)
def test_merge_applies_duplicate_key_policy(table, rows, duplicates, versions):
    batch_df = rows(*[("a", version, "new", "p") for version in (None, 3, 2)])
    merge(
        table, batch_df, MergeRules(["key"], recency=["version"], duplicates=duplicates)
    )
    assert count_values(table.read().filter("key = 'a'"), "version") == Counter(
        versions
    )


def test_merge_with_error_policy_raises_on_duplicate_keys(table, rows):
    with pytest.raises(DuplicateKeyError):
        merge(
            table,
            rows(STORED_ROWS[0], STORED_ROWS[0]),
            MergeRules(["key"], duplicates=DuplicatePolicy.ERROR),
        )
    assert count_values(table.read()) == Counter(STORED_ROWS)


def test_keep_latest_deduplicates_before_shuffle(table):
    assert "row_number(), 1, Partial" in explain_plan(
        keep_latest(table.read(), VERSION_MERGE_RULES)
    )


def test_append_discards_staging_files_from_interrupted_write(warehouse, rows):
    log = warehouse.log("things", StructType.fromDDL(SCHEMA))
    log.append(rows(*STORED_ROWS))
    shutil.copytree(log.path, f"{warehouse.root}/_staging/things")
    log.append(log.rows(), replacing=["batch=0"])
    assert count_values(log.rows()) == Counter(STORED_ROWS)
    assert data_files(warehouse.root) == data_files(log.path)
