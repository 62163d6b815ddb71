"""Identify and quarantine the raw rows, values and files that fail source tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.operators.lookup import Lookup
from regsnap.operators.rules import Rule, violates_any_rule, get_failing_rows
from regsnap.plans.quality.suites import COMPLETENESS_THRESHOLDS, SOURCE_RULES
from regsnap.session import run_concurrently
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import Table

_HOLD = "hold"


def find_unexpected_values(
    raw_df: DataFrame, rules: Sequence[Rule] = SOURCE_RULES
) -> DataFrame:
    """Return accepted-values violations with row counts, file counts and first/last load times."""
    accepted_values_rules = [rule for rule in rules if rule.kind == "accepted_values"]
    return (
        get_failing_rows(raw_df, accepted_values_rules)
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def quarantine_invalid_rows(
    raw_df: DataFrame, quarantine_table: Table, rules: Sequence[Rule] = SOURCE_RULES
) -> DataFrame:
    """Overwrite the quarantine table with rows that violate a rule and return the valid rows."""
    quarantine_table.replace(raw_df.filter(violates_any_rule(rules)))
    return raw_df.filter(~violates_any_rule(rules))


def evaluate_quality_gate(
    raw_df: DataFrame, rules: Sequence[Rule] = SOURCE_RULES
) -> DataFrame:
    """Decide per file: hold on any rule violation, warn on low state completeness, else publish."""
    file_stats_df = raw_df.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(violates_any_rule(rules)).alias("error_rows"),
        F.count_if(F.isnull("etat_admin_etab")).alias("stateless_rows"),
    )
    state_completeness = (F.col("row_count") - F.col("stateless_rows")) / F.col(
        "row_count"
    )
    decision = (
        F.when(F.col("error_rows") > 0, _HOLD)
        .when(
            state_completeness < COMPLETENESS_THRESHOLDS["etat_etablissement"], "warn"
        )
        .otherwise("publish")
    )
    return file_stats_df.withColumn("decision", decision)


def apply_quality_gate(
    raw_df: DataFrame, published_table: Table, held_table: Table
) -> DataFrame:
    """Route all rows of each file to the published or held table and return the decisions."""
    decisions_df = checkpoint(evaluate_quality_gate(raw_df))
    held_files = Lookup(
        decisions_df.filter(F.col("decision") == _HOLD).select("file_id"), "file_id"
    )
    run_concurrently(
        raw_df.sparkSession,
        lambda: held_table.replace(held_files.keep(raw_df)),
        lambda: published_table.replace(held_files.exclude(raw_df)),
    )
    return decisions_df
