"""Measure residual personal data exposure and re-identification risk in the published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.keys import month_label, month_index, split_month_index
from regsnap.functions.numbers import percent, sum_where
from regsnap.functions.predicates import has_plausible_month, is_active_and_public
from regsnap.operators.pii import drop_pii_columns
from regsnap.plans.models.fact import FACT_KEY, LOAD_TIME_COLUMN, fact_rows
from regsnap.plans.models.mart import rename_month_columns
from regsnap.sources.warehouse import MONTH_LABEL
from regsnap.vocabulary import PUBLIC, RESTRICTED

# Columns of the pseudonymised fact that a neighbour or a customer of an establishment would know.
QUASI_IDENTIFIERS = (
    "code_departement",
    "code_naf_etab",
    "categorie_juridique",
    "tranche_effectif",
)

# Establishments in an equivalence class smaller than this are easy to re-identify.
K_ANONYMITY_THRESHOLD = 5


def pseudonymised_fact(raw: DataFrame) -> DataFrame:
    """Build the publishable fact rows, dropping every column tagged as PII."""
    return drop_pii_columns(fact_rows(raw, diffusible_only=True).drop(LOAD_TIME_COLUMN))


def compute_reidentification_risk(
    published: DataFrame,
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
    min_group_size: int = K_ANONYMITY_THRESHOLD,
) -> DataFrame:
    """Count establishments per month that are unique or in a small group by quasi-identifiers.

    This measures k-anonymity (Sweeney, 2002). Duplicate rows do not increase a group's size.
    """
    group_size = F.col("size")
    groups_df = published.groupBy(MONTH_LABEL, *quasi_identifiers).agg(
        F.count_distinct(FACT_KEY).alias("size")
    )
    monthly_df = groups_df.groupBy(MONTH_LABEL).agg(
        F.sum(group_size).alias("establishments"),
        F.count_if(group_size == 1).alias("singled_out"),
        sum_where(group_size < min_group_size, "size").alias("at_risk"),
    )
    return monthly_df.withColumn(
        "at_risk_pct", percent(F.col("at_risk"), F.col("establishments"))
    )


def find_opted_out_units_in_mart(staged: DataFrame) -> DataFrame:
    """Find units that are restricted in their latest snapshot but still counted in the mart.

    An opt-out changes the status from its month onward, while earlier snapshots stay public. Rows
    with a mistyped year are ignored when determining the latest status, but still count in the mart.
    """
    month = F.when(has_plausible_month(), month_index())
    status = F.col("statut_diffusion")
    is_in_mart = is_active_and_public(
        F.col("etat_etablissement"), status
    ) & F.isnotnull("commune")
    identified_df = rename_month_columns(staged).filter(F.isnotnull("siren"))
    units_df = identified_df.groupBy("siren").agg(
        F.max(F.when(status == RESTRICTED, month)).alias("restricted"),
        F.max(F.when(status == PUBLIC, month)).alias("public"),
        F.count_if(is_in_mart).alias("mart_rows"),
    )
    return units_df.filter(
        (F.col("restricted") >= F.col("public")) & (F.col("mart_rows") > 0)
    ).select(
        "siren",
        month_label(*split_month_index(F.col("public"))).alias("last_public_month"),
        month_label(*split_month_index(F.col("restricted"))).alias(
            "last_restricted_month"
        ),
        "mart_rows",
    )
