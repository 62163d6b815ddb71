"""Tests for conforming rows to a target schema by column name."""

import json
from datetime import date

from pyspark.sql.types import StructType

from regsnap.operators.conform import accepted, conform_to_schema, get_rejected_rows
from tests.made_up import make_df, count_values

TARGET_SCHEMA = "name string, born string, year int, epoch long"


def conform_rows(spark, schema_ddl, rows):
    return conform_to_schema(
        make_df(spark, schema_ddl, rows), StructType.fromDDL(TARGET_SCHEMA)
    )


def test_columns_match_by_name_ignoring_case_and_order(spark):
    schema_ddl = "YEAR long, `odd.extra` int, Born date, name string"
    accepted_df = accepted(
        conform_rows(spark, schema_ddl, [(2026, 1, date(987, 6, 5), "[ND]")])
    )
    assert accepted_df.dtypes == make_df(spark, TARGET_SCHEMA, []).dtypes
    assert count_values(accepted_df) == {("[ND]", "0987-06-05", 2026, None): 1}


def test_rejects_only_rows_with_invalid_values(spark):
    conformed_df = conform_rows(
        spark, "epoch string, year long", [(" 5", 1), ("x", 2**31), (None, 2**31)]
    )
    assert count_values(accepted(conformed_df), "epoch", "year") == {(5, 1): 1}
    errors = count_values(
        get_rejected_rows(conformed_df), "bad_column", "bad_value", "bad_columns"
    )
    assert errors == {("year", "2147483648", 2): 1, ("year", "2147483648", 1): 1}


def test_rejects_lossy_casts_to_integer(spark):
    conformed_df = conform_rows(
        spark, "year double", [(2026.0,), (2026.5,), (float("nan"),), (1e30,)]
    )
    assert count_values(accepted(conformed_df), "year") == {2026: 1}
    assert get_rejected_rows(conformed_df).count() == 3


def test_rejected_rows_preserve_all_source_values(spark):
    row = get_rejected_rows(
        conform_rows(spark, "year string, extra int, note string", [("", 4, None)])
    ).first()
    assert json.loads(row.delivered_values) == {"year": "", "extra": 4, "note": None}
