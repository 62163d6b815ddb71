"""Tests for upserting a batch that is too large to broadcast."""

from collections import Counter

from regsnap.operators.lookup import BROADCAST_BYTES_SETTING
from regsnap.operators.merge import overwrite_keys, with_merge_actions
from regsnap.sources.tables import SHARD
from regsnap.sources.warehouse import Warehouse
from tests.made_up import make_df, count_values
from tests.query_plans import explain_plan
from tests.sessions import LARGE_DATA_SETTINGS, new_isolated_session

SCHEMA = "key string, note string, part string"


def test_upserting_wide_rows_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    session = new_isolated_session(
        spark, LARGE_DATA_SETTINGS | {BROADCAST_BYTES_SETTING: "1000"}
    )
    table = Warehouse(session, tmp_path).table("things", "part", SHARD)
    table.replace(make_df(session, SCHEMA, [(key, "old", "p") for key in "aab"]))
    original_rewrite = table.rewrite_partitions
    plans = []

    def rewrite_spy(df, *args):
        plans.append(explain_plan(df))
        original_rewrite(df, *args)

    monkeypatch.setattr(table, "rewrite_partitions", rewrite_spy)
    wide_row = ("a", "long" * 300, "p")
    new_row = ("c", None, "q")
    batch_df = with_merge_actions(
        table, make_df(session, SCHEMA, [wide_row, new_row]), "key"
    )
    overwrite_keys(table, batch_df, "key")
    assert count_values(table.rows()) == Counter(
        [wide_row, wide_row, ("b", "old", "p"), new_row]
    )
    assert "BroadcastHashJoin LeftAnti" in plans[0]
