"""The commune mart: active establishments per commune, company category and month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import calendar_years_between
from regsnap.vocabulary import IS_EMPLOYER, NO_CATEGORY

_LOCATION_COLUMNS = ("commune", "code_postal", "code_commune", "code_departement")
_CATEGORY_COLUMN = "categorie_entreprise"
_MONTH_COLUMNS = ("annee_snapshot", "mois_snapshot")

MART_GRAIN = (*_LOCATION_COLUMNS, _CATEGORY_COLUMN, *_MONTH_COLUMNS)


def rename_month_columns(df: DataFrame) -> DataFrame:
    """Rename the snapshot year and month columns to ``annee`` and ``mois`` for reporting."""
    return df.withColumnsRenamed(
        dict(zip(_MONTH_COLUMNS, ("annee", "mois"), strict=True))
    )


def filter_mart_eligible(active_rows: DataFrame) -> DataFrame:
    """Filter active rows to those eligible for the mart, which requires a non-null commune."""
    return active_rows.filter(F.col("commune").isNotNull())


def build_establishment_count_aggs() -> list[Column]:
    """Build the aggregate expressions that count establishments, head offices and employers."""
    return [
        F.count("*").alias("nb_etablissements"),
        F.count_if("est_siege").alias("nb_sieges"),
        F.count_if(F.col("est_employeur") == IS_EMPLOYER).alias("nb_employeurs"),
    ]


def aggregate_to_mart(
    active_rows: DataFrame, run_date: date, *, most_frequent: bool = False
) -> DataFrame:
    """Aggregate active rows to the mart grain, with ages as of ``run_date``.

    ``naf_dominant`` is the group's minimum activity code, which is cheap and deterministic, or its
    mode if ``most_frequent`` is set. Null categories are filled after grouping, so they stay
    separate from rows that were delivered with the placeholder value.
    """
    naf_code = F.col("code_naf_etab")
    measures = [
        *build_establishment_count_aggs(),
        F.avg(calendar_years_between(F.col("date_creation_etab"), run_date)).alias(
            "anciennete_moy_annees"
        ),
        (
            F.mode(naf_code, deterministic=True) if most_frequent else F.min(naf_code)
        ).alias("naf_dominant"),
    ]
    aggregated_df = (
        filter_mart_eligible(active_rows).groupBy(*MART_GRAIN).agg(*measures)
    )
    output_columns = [
        name for name in aggregated_df.columns if name not in _MONTH_COLUMNS
    ] + list(_MONTH_COLUMNS)
    return aggregated_df.fillna({_CATEGORY_COLUMN: NO_CATEGORY}).select(output_columns)
