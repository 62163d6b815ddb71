"""Recover missing creation dates and states in the raw rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.dates import (
    calendar_years_between,
    epoch_micros_to_date,
    parse_date,
)
from regsnap.functions.predicates import null_as_false, is_active_and_public
from regsnap.functions.text import clean_text
from regsnap.operators.lookup import Lookup


def _add_creation_dates(df: DataFrame) -> DataFrame:
    """Add the ``parsed`` and ``epoch`` creation dates and coalesce them into ``repaired``."""
    date_sources = {
        "parsed": parse_date("date_creation_etab_parsed"),
        "epoch": epoch_micros_to_date("date_creation_etab"),
    }
    return df.withColumns(date_sources).withColumn(
        "repaired", F.coalesce(*date_sources)
    )


def resolve_creation_dates(df: DataFrame) -> DataFrame:
    """Return each row's resolved creation date, its source and whether the sources disagree."""
    date_origin = F.when(F.isnotnull("parsed"), "parsed").when(
        F.isnotnull("epoch"), "epoch"
    )
    return _add_creation_dates(df).select(
        "siret",
        "annee",
        "mois",
        F.col("repaired").alias("date_creation"),
        date_origin.otherwise("none").alias("date_origin"),
        null_as_false(F.col("parsed") != F.col("epoch")).alias("disagrees"),
    )


def compare_commune_ages(df: DataFrame, run_date: date) -> DataFrame:
    """Compare active establishments' mean age before and after repair, per commune and month."""

    def build_mean_age_agg(date_column: str) -> Column:
        return F.avg(calendar_years_between(F.col(date_column), run_date)).alias(
            f"mean_age_{date_column}"
        )

    active_df = df.filter(
        is_active_and_public(F.col("etat_admin_etab"), clean_text("statut_diffusion"))
    )
    return (
        _add_creation_dates(active_df)
        .groupBy("code_commune", "annee", "mois")
        .agg(
            F.count("*").alias("row_count"),
            F.count("parsed").alias("parsed_rows"),
            F.count("repaired").alias("repaired_rows"),
            build_mean_age_agg("parsed"),
            build_mean_age_agg("repaired"),
        )
    )


def forward_fill_missing_states(df: DataFrame) -> DataFrame:
    """Return each null-state row with the last known state and activity as of its month.

    This as-of join avoids a range join. Rows are aggregated by establishment and month, the latest
    record with a state is forward-filled, and the null-state rows are joined on siret and month.
    """
    join_keys = ["siret", "annee", "mois"]
    fill_columns = ["etat_admin_etab", "activite_principale_etab"]
    is_state_missing = F.isnull("etat_admin_etab")
    candidate = F.when(
        ~is_state_missing, F.struct("annee", "mois", "loaded_at", *fill_columns)
    )
    fill_window = Window.partitionBy("siret").orderBy("annee", "mois")
    fill_values_df = (
        df.groupBy(join_keys)
        .agg(
            F.max(candidate).alias("best"),
            F.count_if(is_state_missing).alias("needing"),
        )
        .withColumn("donor", F.last("best", ignorenulls=True).over(fill_window))
        .filter(F.col("needing") > 0)
        .select(
            *join_keys,
            "needing",
            *[f"donor.{name}" for name in fill_columns],
            F.col("donor.annee").alias("donor_annee"),
            F.col("donor.mois").alias("donor_mois"),
        )
    )
    fill_lookup = Lookup(fill_values_df, *join_keys, rows_per_key="needing")
    return fill_lookup.join(
        df.filter(is_state_missing).select(*join_keys, "file_id"), "left"
    )
