"""Tests for how much data each task sorts during a batch merge."""

import re

import pytest
from pyspark.sql import functions as F

from regsnap.operators.merge import MergeRules, keep_latest, merge
from regsnap.sources.warehouse import Warehouse
from tests.made_up import count_values
from tests.query_plans import explain_plan
from tests.sessions import new_isolated_session

RULES = MergeRules(["key"], recency=["version"])


@pytest.fixture
def table(spark, tmp_path):
    session = new_isolated_session(spark, {"spark.regsnap.merge.rowsPerTask": "100"})
    return Warehouse(session, tmp_path).table("things", "part")


def batch_of(table, key_expr: str):
    df = table.spark.range(2_000, numPartitions=2)
    df = df.selectExpr(f"{key_expr} AS key", "id % 5 AS version", "string(id) AS note")
    return df.withColumn("part", F.col("key") % 2)


def test_initial_merge_shuffles_once_and_sorts_only_small_partitions(
    table, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(table, "replace", written_dfs.append)
    monkeypatch.setattr(table, "read", lambda: written_dfs[0])
    merge(table, batch_of(table, "id"), RULES)
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", explain_plan(written_dfs[0]), re.MULTILINE
    )
    assert plan_nodes == ["Exchange", "Sort"]
    partition_sizes = count_values(written_dfs[0].select(F.spark_partition_id()))
    assert partition_sizes.total() == 2_000
    assert max(partition_sizes.values()) < 200


def test_merge_matches_keep_latest_for_skewed_keys_and_ties(table):
    batch_df = batch_of(table, "IF(id < 1800, 7, id % 100)")
    expected = count_values(keep_latest(batch_df, RULES))
    for action in ("inserted", "updated"):
        assert count_values(merge(table, batch_df, RULES), "merge_action") == {
            action: 100
        }
        assert count_values(table.read()) == expected
