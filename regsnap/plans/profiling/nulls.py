"""Profile null rates, co-occurrence patterns and causes in the valid raw rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regsnap.functions.numbers import to_wide_decimal, percent, sum_where
from regsnap.functions.predicates import (
    BUSINESS_COLUMNS,
    null_as_false,
    count_true,
    is_empty_record,
)
from regsnap.functions.text import is_placeholder
from regsnap.operators.reshape import aggregate_column_metrics
from regsnap.schemas import SOURCE_COLUMNS
from regsnap.sources.scratch import checkpoint
from regsnap.vocabulary import RESTRICTED

DRIFT_TOLERANCE = Fraction(5, 100)

_MASK_BITS = 63


def null_profile(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Count the null and placeholder values in each column."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }

    def build_metrics(name: str) -> dict[str, Column]:
        has_placeholder = (
            is_placeholder(name) if name in string_columns else F.lit(False)
        )
        return {
            "row_count": F.count("*"),
            "null_rows": F.count("*") - F.count(name),
            "placeholder_rows": F.count_if(has_placeholder),
        }

    profile_df = aggregate_column_metrics(df, columns, build_metrics)
    return profile_df.withColumn(
        "null_pct", percent(F.col("null_rows"), F.col("row_count"))
    )


def count_null_cohorts(
    df: DataFrame,
    columns: Sequence[str] = BUSINESS_COLUMNS,
    by: Sequence[str] = ("annee", "mois"),
) -> DataFrame:
    """Count the rows per group where all the given columns are null, and where only some are."""
    null_count = count_true(F.isnull(name) for name in columns)
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if(null_count == len(columns)).alias("hollow_rows"),
        F.count_if(null_count.between(1, len(columns) - 1)).alias("partly_null_rows"),
    )
    return counts_df.withColumn(
        "hollow_pct", percent(F.col("hollow_rows"), F.col("row_count"))
    )


def trace_all_null_rows(df: DataFrame) -> DataFrame:
    """Count empty records per file, with and without a populated row for the same siret and month.

    Rows are pre-aggregated by establishment, month and file, so each window partition has one row
    per file regardless of duplicates. Files with no empty records are omitted.
    """
    counts_df = df.groupBy("siret", "annee", "mois", "file_id").agg(
        F.count("*").alias("rows"), F.count_if(is_empty_record()).alias("hollow")
    )
    siret_month_window = Window.partitionBy("siret", "annee", "mois")
    has_populated_row = F.bool_or(F.col("rows") > F.col("hollow")).over(
        siret_month_window
    )
    file_counts_df = (
        counts_df.withColumn("has_twin", has_populated_row)
        .groupBy("file_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("hollow").alias("hollow_rows"),
            sum_where(F.col("has_twin"), "hollow").alias("with_twin"),
            sum_where(~F.col("has_twin"), "hollow").alias("without_twin"),
        )
    )
    return file_counts_df.filter(F.col("hollow_rows") > 0)


def count_null_patterns(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return each combination of null columns with its row count, file count and share of rows.

    Rows are grouped by bitmasks, which are decoded to column names once per pattern.
    """
    columns_by_mask = {
        f"mask_{n}": names
        for n, names in enumerate(batched(sorted(columns), _MASK_BITS))
    }

    def build_null_mask(names: Sequence[str]) -> Column:
        return sum(
            F.shiftleft(F.isnull(name).cast("long"), bit)
            for bit, name in enumerate(names)
        )

    patterns_df = checkpoint(
        df.groupBy(
            [
                build_null_mask(names).alias(mask)
                for mask, names in columns_by_mask.items()
            ]
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
    null_column_names = [
        F.when(F.bit_get(mask, F.lit(bit)) == 1, name)
        for mask, names in columns_by_mask.items()
        for bit, name in enumerate(names)
    ]
    return patterns_df.select(
        F.concat_ws(",", *null_column_names).alias("null_columns"),
        sum(map(F.bit_count, columns_by_mask)).alias("null_count"),
        "row_count",
        "file_count",
        (F.col("row_count") / patterns_df.agg(F.sum("row_count")).scalar()).alias(
            "row_share"
        ),
    )


def count_nulls_by_cause(
    df: DataFrame, column: str, causes: Mapping[str, Column]
) -> DataFrame:
    """Count a column's nulls by first matching cause, plus ``unexplained`` and ``total`` rows."""
    first_cause = F.coalesce(
        *[F.when(condition, name) for name, condition in causes.items()],
        F.lit("unexplained"),
    )
    classified_df = df.select(F.when(F.isnull(column), first_cause).alias("found"))

    def build_metrics(cause: str) -> dict[str, Column]:
        null_count = (
            F.count("found")
            if cause == "total"
            else F.count_if(F.col("found") == cause)
        )
        return {"null_rows": null_count, "null_pct": percent(null_count, F.count("*"))}

    report_df = aggregate_column_metrics(
        classified_df, [*causes, "unexplained", "total"], build_metrics
    )
    return report_df.withColumnRenamed("column_name", "cause")


def explain_missing_postcodes(staged_df: DataFrame) -> DataFrame:
    """Attribute missing postcodes to empty records (``structural``) or ``restricted`` units."""
    causes = {
        "structural": F.isnull("etat_etablissement"),
        "restricted": F.col("statut_diffusion") == RESTRICTED,
    }
    return count_nulls_by_cause(staged_df, "code_postal", causes)


def detect_null_rate_drift(
    df: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    tolerance: Fraction = DRIFT_TOLERANCE,
) -> DataFrame:
    """Compute monthly null rates per column and flag month-over-month drift above ``tolerance``.

    Rates are compared as exact fractions because 0.55 - 0.5 exceeds 0.05 in floating point.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        return {"rows": F.count("*"), "nulls": F.count("*") - F.count(name)}

    monthly_df = aggregate_column_metrics(
        df, columns, build_metrics, by=["annee", "mois"]
    )
    column_window = Window.partitionBy("column_name").orderBy("annee", "mois")
    null_count = F.col("nulls")
    row_count = F.col("rows")
    prev_null_count = F.lag(null_count).over(column_window)
    prev_row_count = F.lag(row_count).over(column_window)
    scaled_delta = F.abs(
        to_wide_decimal(null_count) * prev_row_count
        - to_wide_decimal(prev_null_count) * row_count
    )
    has_drifted = (
        scaled_delta * tolerance.denominator
        > to_wide_decimal(row_count) * prev_row_count * tolerance.numerator
    )
    return monthly_df.select(
        "column_name",
        "annee",
        "mois",
        (null_count / row_count).alias("null_rate"),
        (prev_null_count / prev_row_count).alias("previous_rate"),
        null_as_false(has_drifted).alias("drifted"),
    )
