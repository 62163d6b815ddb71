"""Tests that broadcast and salted lookup joins return the same rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from regsnap.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from tests.made_up import make_df, count_values
from tests.query_plans import explain_plan
from tests.sessions import LARGE_DATA_SETTINGS, new_isolated_session

ENTRIES = [("hot", 1), ("rare", 2), ("unused", 3), (None, 4)]
KEYS = ["hot"] * 90 + ["rare", "unknown", "unknown"] + [None] * 40


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
def test_joins(spark, settings):
    session = new_isolated_session(spark, settings)
    lookup = Lookup(make_df(session, "key string, value int", ENTRIES), "key")
    df = make_df(session, "key string", [(key,) for key in KEYS]).repartition(5)

    matched = Counter({("hot", 1): 90, ("rare", 2): 1})
    assert count_values(lookup.join(df)) == matched
    assert count_values(lookup.join(df, "left")) == {
        **matched,
        ("unknown", None): 2,
        (None, None): 40,
    }
    assert count_values(lookup.keep(df)) == {"hot": 90, "rare": 1}
    assert count_values(lookup.exclude(df)) == {"unknown": 2, None: 40}
    assert count_values(lookup.flag(df, "listed"), "listed") == {True: 91, False: 42}


def test_salting_distributes_identical_rows_across_partitions(spark):
    session = new_isolated_session(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    )
    lookup = Lookup(make_df(session, "key string, value int", ENTRIES), "key")
    df = session.range(4_000, numPartitions=40).selectExpr(
        "IF(id < 0, 'rare', 'hot') AS key"
    )
    partition_sizes = count_values(lookup.join(df).select(F.spark_partition_id()))
    assert partition_sizes.total() == 4_000
    assert max(partition_sizes.values()) < 4_000 / 3


def test_broadcast_threshold_accounts_for_value_size(spark):
    session = new_isolated_session(
        spark, LARGE_DATA_SETTINGS | {BROADCAST_BYTES_SETTING: "1000"}
    )
    df = make_df(session, "key string", [("a",)])

    def is_shuffled(value: str) -> bool:
        lookup = Lookup(
            make_df(session, "key string, value string", [("a", value)]), "key"
        )
        return "SortMergeJoin" in explain_plan(lookup.join(df))

    assert not is_shuffled("short")
    assert is_shuffled("long" * 300)
