"""Tests for how small-file compaction splits its input across tasks."""

import pytest

from regsnap.plans.ingestion import compaction
from tests.made_up import data_files, make_raw_df, raw_row, count_values
from tests.query_plans import explain_plan


@pytest.fixture
def raw(spark, warehouse):
    for file_id in range(6):
        rows = [
            raw_row(unit, file_id=file_id, mois=month)
            for unit in range(9)
            for month in (1, 2)
        ]
        warehouse.raw.append(make_raw_df(spark, rows))
    return warehouse.raw


def three_file_target_bytes(table) -> int:
    return 3 * max(file.stat().st_size for file in data_files(table.path))


def test_compaction_uses_one_task_per_output_file_without_shuffle(raw, monkeypatch):
    expected = count_values(raw.rows())
    original_append = raw.append
    append_calls = []

    def append_spy(df, replacing):
        append_calls.append(("Exchange" in explain_plan(df), df.rdd.getNumPartitions()))
        original_append(df, replacing=replacing)

    monkeypatch.setattr(raw, "append", append_spy)
    compaction.compact(raw, three_file_target_bytes(raw))
    # These tiny files are mostly Parquet footer, so the output is small enough to compact again.
    assert append_calls == [(False, 4), (False, 2)]
    assert count_values(raw.rows()) == expected


def test_large_compaction_is_split_into_multiple_appends(raw, monkeypatch):
    monkeypatch.setattr(compaction, "_FILES_PER_APPEND", 1)
    expected = count_values(raw.rows())
    initial_batches = raw.batches()
    target_bytes = three_file_target_bytes(raw)
    compaction.compact(raw, target_bytes)
    assert raw.batches() > initial_batches + 1
    assert count_values(raw.rows()) == expected
    small_files_df = compaction.list_data_files(raw).filter(
        f"bytes < {target_bytes} / 2"
    )
    assert max(count_values(small_files_df, "month").values(), default=0) <= 1
