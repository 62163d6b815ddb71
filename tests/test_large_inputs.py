"""Tests that unusually wide or long inputs produce complete results."""

from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.cli import main
from regsnap.plans.analytics.segments import cluster_communes_by_activity
from regsnap.plans.profiling.nulls import count_null_patterns
from regsnap.plans.quality.jobs import quality_declared_rules
from tests.made_up import (
    append_parquet_file,
    make_raw_df,
    raw_row,
    siren_of,
    count_values,
)


def test_evaluates_every_rule_in_large_rule_set(spark, tmp_path):
    append_parquet_file(tmp_path / "raw_etablissements.parquet", [raw_row(mois=600)])
    base_rule = {"kind": "between", "column_name": "mois"}
    rules = [base_rule | {"rule_id": n, "max_value": n % 1_000} for n in range(10_001)]
    append_parquet_file(
        tmp_path / "quality_rules.parquet", rules, schemas.QUALITY_RULES
    )
    actual = count_values(
        quality_declared_rules(spark, tmp_path), "rule_id", "failures"
    )
    assert actual == {(n, int(n % 1_000 < 600)): 1 for n in range(10_001)}


def test_clustering_handles_high_cardinality_divisions(spark):
    df = spark.range(10_001).selectExpr(
        "string(id % 6) AS code_commune",
        "string(id) AS siret",
        "concat(char(33 + id % 101), char(33 + id div 101)) AS code_naf_etab",
    )
    assignments = cluster_communes_by_activity(df).collect()
    assert sum(row.triples for row in assignments) == 10_001
    assert {row.segment for row in assignments} == {0, 1, 2, 3}


def test_null_patterns_support_wide_schemas(spark):
    column_names = [f"c{n:03d}" for n in range(130)]
    columns = [
        F.nullif("id", F.lit(n % 64)).alias(name) for n, name in enumerate(column_names)
    ]
    df = spark.range(1, 3).select(F.lit(1).alias("file_id"), *columns)
    actual = count_values(
        count_null_patterns(df, column_names), "null_columns", "null_count"
    )
    assert actual == {("c001,c065,c129", 3): 1, ("c002,c066", 2): 1}


def test_access_command_prints_every_row(spark, warehouse, capsys):
    warehouse.raw.append(
        make_raw_df(spark, [raw_row(1, branch) for branch in range(1_234)])
    )
    main(["access", warehouse.root, siren_of(1)])
    assert capsys.readouterr().out.count("FIRME 1") == 1_234
