"""Synthetic snapshots that pass every test, for smoke testing a landing directory or cluster."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.functions.numbers import floor_div
from regsnap.schemas import SOURCE_COLUMNS
from regsnap.vocabulary import ACTIVE, CLOSED, PUBLIC, RESTRICTED, WITHHELD

_ESTABLISHMENTS_PER_UNIT = 3


def generate_sample_snapshots(
    spark: SparkSession,
    num_establishments: int,
    num_months: int,
    first_month: date = date(2026, 1, 1),
) -> DataFrame:
    """Generate deterministic sample data with one row per establishment and month.

    Like the publisher's files, the output has upper-case column names and date-typed columns.
    """
    establishment_id = F.col("id") % num_establishments
    unit_id = floor_div(establishment_id, _ESTABLISHMENTS_PER_UNIT)
    branch_index = establishment_id % _ESTABLISHMENTS_PER_UNIT
    month = F.add_months(
        F.lit(first_month), floor_div(F.col("id"), num_establishments).cast("int")
    )

    def hash_bucket(
        salt: str, num_buckets: int, key: Column = establishment_id
    ) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(num_buckets)).cast("int")

    def if_else(condition: Column, if_true: str, if_false: Column | str) -> Column:
        return F.when(condition, if_true).otherwise(if_false)

    siren = F.format_string("%09d", unit_id)
    nic = F.format_string("%05d", branch_index + 1)
    legal_name = F.concat(F.lit("SAMPLE "), siren)
    commune = hash_bucket("commune", 200)
    is_employer = hash_bucket("staff", 2) == 0
    is_restricted = hash_bucket("diffusion", 10, unit_id) == 0
    creation_date = F.date_sub(F.lit(first_month), hash_bucket("age", 10_000))
    closure_date = F.add_months(F.lit(first_month), hash_bucket("life", 120))
    column_exprs = {
        "siren": siren,
        "nic": nic,
        "siret": F.concat(siren, nic),
        "statut_diffusion": if_else(is_restricted, RESTRICTED, PUBLIC),
        "date_creation_etab": F.lit(None).cast("long"),
        "tranche_effectif": if_else(is_employer, "1 à 4 salariés", "Sans salarié"),
        "activite_principale_etab": F.format_string(
            "%02d.00Z", hash_bucket("activity", 99)
        ),
        "etablissement_siege": if_else(branch_index == 0, "oui", "non"),
        "code_postal": if_else(
            is_restricted, WITHHELD, F.format_string("44%03d", commune * 5)
        ),
        "commune": F.format_string("SAMPLE TOWN %d", commune),
        "code_commune": F.format_string("44%03d", commune),
        "departement": F.lit("Sample department"),
        "code_departement": F.lit("44"),
        "region": F.lit("Sample region"),
        "code_region": F.lit("00"),
        "etat_admin_etab": if_else(closure_date <= month, CLOSED, ACTIVE),
        "date_fermeture_etab": F.when(closure_date <= month, closure_date),
        "denomination_unite_legale": if_else(is_restricted, WITHHELD, legal_name),
        "categorie_entreprise": F.when(hash_bucket("category", 3, unit_id) > 0, "PME"),
        "etat_admin_ul": F.lit("Active"),
        "caractere_employeur": if_else(is_employer, "Oui", "Non"),
        "activite_principale_ul": F.format_string(
            "%02d.00Z", hash_bucket("activity", 99, unit_id)
        ),
        "categorie_juridique": if_else(is_restricted, "1000", "5100"),
        "date_creation_ul": F.date_sub(
            F.lit(first_month), 10_000 + hash_bucket("age", 1_000, unit_id)
        ),
        "annee": F.year(month),
        "mois": F.month(month),
        "date_creation_etab_parsed": creation_date,
    }
    columns = [column_exprs[name].alias(name.upper()) for name in SOURCE_COLUMNS]
    return spark.range(num_establishments * num_months).select(columns)
