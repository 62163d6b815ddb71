"""Staging layer: valid raw rows with columns cleaned, cast and renamed to their business names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.functions.dates import epoch_micros_to_date, parse_date_sql
from regsnap.functions.predicates import (
    IS_VALID_SQL,
    VALIDITY_CHECKS,
    null_as_false,
    is_active_and_public,
    is_valid,
)
from regsnap.functions.text import clean_text_sql
from regsnap.operators.pii import build_pii_comment, build_pii_metadata
from regsnap.sources.files import parquet_table_sql
from regsnap.vocabulary import IS_HEAD_OFFICE

STAGING_VIEW = "staging_establishments"

# SQL expression that derives each staging column from a raw row. Shared by the DataFrame and view.
_COLUMN_EXPRESSIONS = {
    "siren": "siren",
    "nic": "nic",
    "siret": "siret",
    "date_creation_etab": parse_date_sql("date_creation_etab_parsed"),
    "date_fermeture_etab": parse_date_sql("date_fermeture_etab"),
    "date_creation_ul": parse_date_sql("date_creation_ul"),
    "etat_etablissement": "etat_admin_etab",
    "est_siege": f"etablissement_siege = '{IS_HEAD_OFFICE}'",
    "statut_diffusion": clean_text_sql("statut_diffusion"),
    "code_naf_etab": "activite_principale_etab",
    "code_naf_ul": "activite_principale_ul",
    "tranche_effectif": clean_text_sql("tranche_effectif"),
    "categorie_entreprise": clean_text_sql("categorie_entreprise"),
    "categorie_juridique": "categorie_juridique",
    "est_employeur": "caractere_employeur",
    "code_postal": clean_text_sql("code_postal"),
    "commune": clean_text_sql("commune"),
    "code_commune": "code_commune",
    "code_departement": "code_departement",
    "departement": "departement",
    "code_region": "code_region",
    "region": "region",
    "denomination": clean_text_sql("denomination_unite_legale"),
    "etat_unite_legale": "etat_admin_ul",
    "annee_snapshot": "annee",
    "mois_snapshot": "mois",
}

# Staging columns that can identify a sole trader, mapped to their PII category.
PII_COLUMNS = {
    "siren": "identifier",
    "siret": "identifier",
    "denomination": "name",
    "code_postal": "location",
    "commune": "location",
    "code_commune": "location",
    "date_creation_etab": "date",
    "date_creation_ul": "date",
}


def build_staging(
    raw: DataFrame, *, carry: Sequence[str] = (), repair_dates: bool = False
) -> DataFrame:
    """Build one staging row per valid raw row and tag the PII columns.

    Args:
        raw: Batch or streaming DataFrame of raw rows.
        carry: Raw columns to pass through unchanged, such as ``file_id``.
        repair_dates: Whether to fill missing creation dates from the epoch column.
    """
    columns = {
        name: F.expr(f"{sql} AS {name}") for name, sql in _COLUMN_EXPRESSIONS.items()
    }
    if repair_dates:
        date_column = "date_creation_etab"
        columns[date_column] = F.coalesce(
            columns[date_column], epoch_micros_to_date(date_column)
        )
    for name, category in PII_COLUMNS.items():
        columns[name] = columns[name].alias(name, metadata=build_pii_metadata(category))
    return raw.filter(is_valid()).select(*columns.values(), *carry)


def add_staging_columns(raw: DataFrame) -> DataFrame:
    """Add ``staged_<name>`` columns to all raw rows so raw and staging can be tested in one scan.

    The ``in_staging`` and ``in_actives`` flags indicate which layers include each row.
    """
    staged_df = raw.withColumns(
        {f"staged_{name}": F.expr(sql) for name, sql in _COLUMN_EXPRESSIONS.items()}
    )
    state = F.col("staged_etat_etablissement")
    diffusion = F.col("staged_statut_diffusion")
    in_actives = is_valid() & is_active_and_public(state, diffusion)
    return staged_df.withColumns({"in_staging": is_valid(), "in_actives": in_actives})


def publish_staging_view(
    spark: SparkSession,
    raw_path: str,
    view_name: str = STAGING_VIEW,
    *,
    temporary: bool = True,
) -> DataFrame:
    """Create or replace the staging view over the raw table's directory and return its rows.

    The view is stored as SQL text, so each query re-lists the directory and picks up the latest
    loads and erasures. PII columns are tagged in their column comments.
    """
    column_definitions = [
        (
            f"{column} COMMENT '{build_pii_comment(PII_COLUMNS[column])}'"
            if column in PII_COLUMNS
            else column
        )
        for column in _COLUMN_EXPRESSIONS
    ]
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {view_name} ({', '.join(column_definitions)}) "
        f"AS SELECT {', '.join(f'{sql} AS {column}' for column, sql in _COLUMN_EXPRESSIONS.items())} "
        f"FROM {parquet_table_sql(raw_path)} WHERE {IS_VALID_SQL}"
    )
    return spark.table(view_name)


def filter_active(staging_df: DataFrame) -> DataFrame:
    """Filter staging rows to those eligible for reporting: active and publicly diffusible."""
    state = F.col("etat_etablissement")
    diffusion = F.col("statut_diffusion")
    return staging_df.filter(is_active_and_public(state, diffusion))


def build_actives(staging_df: DataFrame) -> DataFrame:
    """Build the mart's input model by keeping active, public rows and dropping unused columns."""
    return filter_active(staging_df).drop(
        "statut_diffusion", "departement", "code_region", "region"
    )


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Return rows that staging rejects, with a flag per check and the first failure as ``reason``."""
    failure_flags = {
        reason: ~null_as_false(F.expr(check))
        for reason, check in VALIDITY_CHECKS.items()
    }
    return raw.filter(~null_as_false(is_valid())).select(
        "*",
        *[flag.alias(f"bad_{reason}") for reason, flag in failure_flags.items()],
        F.coalesce(
            *[F.when(flag, reason) for reason, flag in failure_flags.items()]
        ).alias("reason"),
    )
