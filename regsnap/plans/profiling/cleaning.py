"""Audit silent data loss in staging: nullified values, unparseable dates and dropped rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import DATE_PATTERN, parse_date
from regsnap.functions.numbers import sum_where
from regsnap.functions.predicates import null_as_false, is_valid
from regsnap.functions.text import clean_text, is_placeholder, is_full_match
from regsnap.operators.reshape import unpivot_columns, pad_column_names
from regsnap.vocabulary import ACTIVE, PUBLIC, WITHHELD

CLEANED_COLUMNS = (
    "statut_diffusion",
    "tranche_effectif",
    "categorie_entreprise",
    "code_postal",
    "commune",
    "denomination_unite_legale",
)
DATE_COLUMNS = ("date_creation_etab_parsed", "date_fermeture_etab", "date_creation_ul")


def _classify_by_first_match(class_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first class whose condition is true."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in class_conditions.items()]
    )


def _build_class_count_aggs(class_conditions: Mapping[str, Column]) -> list[Column]:
    """Build one aggregate per class, summing ``count`` where ``found`` equals the class name."""
    return [
        sum_where(F.col("found") == name, "count").alias(name)
        for name in class_conditions
    ]


def audit_placeholders(
    df: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS
) -> DataFrame:
    """Count each column's rows by cleaning outcome, and its distinct values before and after."""
    trimmed = F.trim("value")
    class_conditions = {
        "null_rows": F.isnull("value"),
        "blank_rows": trimmed == "",
        "nd_rows": trimmed == WITHHELD,
        "trimmed_rows": trimmed != F.col("value"),
        "unchanged_rows": F.lit(True),
    }
    unpivoted_df = unpivot_columns(df, {name: F.col(name) for name in columns})
    return (
        pad_column_names(unpivoted_df.groupBy("column_name", "value").count(), columns)
        .withColumn("found", _classify_by_first_match(class_conditions))
        .groupBy("column_name")
        .agg(
            *_build_class_count_aggs(class_conditions),
            F.count("value").alias("distinct_before"),
            F.count_distinct(clean_text("value")).alias("distinct_after"),
        )
    )


def _build_date_class_conditions(column: str) -> dict[str, Column]:
    return {
        "null_rows": F.isnull(column),
        "parsed_rows": parse_date(column).isNotNull(),
        "impossible_rows": is_full_match(F.col(column), DATE_PATTERN),
        "placeholder_rows": is_placeholder(column),
        "number_rows": is_full_match(F.col(column), "-?[0-9]+"),
        "other_rows": F.lit(True),
    }


def audit_date_parsing(
    df: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Count parsed dates and parse failures by reason, per file and date column."""
    class_conditions = _build_date_class_conditions("value")
    unpivoted_df = unpivot_columns(
        df, {name: F.col(name) for name in columns}, carry=["file_id"]
    )
    counts_df = unpivoted_df.groupBy(
        "file_id",
        "column_name",
        _classify_by_first_match(class_conditions).alias("found"),
    ).count()
    return counts_df.groupBy("file_id", "column_name").agg(
        *_build_class_count_aggs(class_conditions)
    )


def reconcile_layers(raw_df: DataFrame) -> DataFrame:
    """Count each month's raw rows by the first filter that drops them, or as reaching the mart."""
    outcome_conditions = {
        "dropped_invalid": ~null_as_false(is_valid()),
        "dropped_not_active": ~F.col("etat_admin_etab").eqNullSafe(ACTIVE),
        "dropped_not_public": ~clean_text("statut_diffusion").eqNullSafe(PUBLIC),
        "dropped_no_commune": clean_text("commune").isNull(),
        "counted_in_mart": F.lit(True),
    }
    return (
        raw_df.withColumn("fate", _classify_by_first_match(outcome_conditions))
        .groupBy("annee", "mois")
        .agg(
            F.count("*").alias("raw_rows"),
            *[
                F.count_if(F.col("fate") == outcome).alias(outcome)
                for outcome in outcome_conditions
            ],
        )
    )
