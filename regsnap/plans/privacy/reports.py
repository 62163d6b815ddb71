"""Reports for the data protection officer on data held, erasures and remaining exposure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.text import in_clear
from regsnap.operators.lookup import Lookup
from regsnap.operators.ordering import with_row_numbers
from regsnap.plans.models.mart import rename_month_columns, filter_mart_eligible
from regsnap.plans.privacy.erasure import filter_erasure_requests, get_requested_units
from regsnap.vocabulary import ACCESS_REQUEST, ERASURE_ACTION, RESTRICTED, ROWS_CHANGED

_NAME_COLUMN = "denomination_unite_legale"
_POSTCODE_COLUMN = "code_postal"
_DISCLOSED_COLUMNS = (
    "siren",
    "siret",
    "statut_diffusion",
    _NAME_COLUMN,
    _POSTCODE_COLUMN,
)


def _is_exposed() -> Column:
    return in_clear(_NAME_COLUMN) | in_clear(_POSTCODE_COLUMN)


def build_access_report(raw_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the identifying columns of all raw rows for units with an access request."""
    unit_lookup = get_requested_units(
        requests_df.filter(F.col("kind") == ACCESS_REQUEST)
    )
    return unit_lookup.keep(raw_df.select(*_DISCLOSED_COLUMNS))


def build_unit_access_report(raw_df: DataFrame, siren: str) -> DataFrame:
    """Build the access report for one unit, using predicate pushdown to the Parquet scan."""
    return raw_df.filter(F.col("siren") == siren).select(*_DISCLOSED_COLUMNS)


def number_audit_entries(audit_log_df: DataFrame) -> DataFrame:
    """Sort the audit log newest first and add ``entry_no``. Null timestamps sort first."""
    sort_order = [F.desc_nulls_first("effectue_le"), F.desc("log_id")]
    numbered_df = with_row_numbers(audit_log_df, sort_order, "entry_no")
    return numbered_df.select("entry_no", *audit_log_df.columns).orderBy("entry_no")


def compute_mart_impact(active_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the communes and months whose mart counts the pending erasures would reduce."""
    unit_lookup = get_requested_units(filter_erasure_requests(requests_df))
    eligible_df = rename_month_columns(filter_mart_eligible(active_df)).select(
        "code_commune", "annee", "mois", "siren"
    )
    is_removed = F.col("removed")
    impact_df = (
        unit_lookup.flag(eligible_df, "removed")
        .groupBy("code_commune", "annee", "mois")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_removed).alias("rows_removed"),
            F.count_if(~is_removed).alias("rows_after"),
            F.count_distinct(F.when(is_removed, F.col("siren"))).alias("units_removed"),
        )
    )
    return impact_df.filter(F.col("rows_removed") > 0)


def verify_erasures(raw_df: DataFrame, audit_log_df: DataFrame) -> DataFrame:
    """Count the rows that still expose a name or postcode for each unit logged as erased.

    ``exposed_since`` counts the exposed rows loaded after the erasure.
    """
    is_successful_erasure = (F.col("action") == ERASURE_ACTION) & (
        F.col("statut") == ROWS_CHANGED
    )
    erased_lookup = Lookup(
        audit_log_df.filter(is_successful_erasure & F.col("siren_concerne").isNotNull())
        .groupBy(F.col("siren_concerne").alias("siren"))
        .agg(F.max("effectue_le").alias("erased_at")),
        "siren",
    )
    matched_df = erased_lookup.join(
        raw_df.select("siren", "loaded_at", _is_exposed().alias("exposed"))
    )
    is_reexposed = F.col("exposed") & (F.col("loaded_at") > F.col("erased_at"))
    counts_df = matched_df.groupBy("siren").agg(
        F.count("*").alias("raw_rows"),
        F.count_if("exposed").alias("exposed_rows"),
        F.count_if(is_reexposed).alias("exposed_since"),
    )
    return (
        erased_lookup.entries.join(counts_df, "siren", "left")
        .fillna(0)
        .withColumn("verified", F.col("exposed_rows") == 0)
        .withColumnRenamed("siren", "siren_concerne")
    )


def find_restricted_leaks(raw_df: DataFrame) -> DataFrame:
    """Find units that opted out of publication but have an unmasked name or postcode."""
    leak_counts_df = (
        raw_df.filter(F.trim("statut_diffusion") == RESTRICTED)
        .groupBy("siren")
        .agg(
            F.count("*").alias("restricted_rows"),
            F.count_if(in_clear(_NAME_COLUMN)).alias("name_leaks"),
            F.count_if(in_clear(_POSTCODE_COLUMN)).alias("postcode_leaks"),
            F.max(F.when(_is_exposed(), F.col("loaded_at"))).alias("last_leak_at"),
        )
    )
    return leak_counts_df.filter(F.col("name_leaks") + F.col("postcode_leaks") > 0)


def summarise_erasures_by_unit(
    processed_requests_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Summarise erasures per requested siren, including rows skipped due to a null status."""
    rows_changed = F.col("nb_lignes_modifiees")
    unit_lookup = Lookup(
        processed_requests_df.groupBy(F.col("siren_concerne").alias("siren")).agg(
            F.count("*").alias("requests"),
            F.count_if(rows_changed > 0).alias("successes"),
            F.sum(rows_changed).alias("rows_changed"),
        ),
        "siren",
    )
    null_status_df = unit_lookup.keep(
        raw_df.filter(F.col("statut_diffusion").isNull()).select("siren")
    )
    skipped_counts_df = null_status_df.groupBy("siren").agg(
        F.count("*").alias("rows_skipped")
    )
    return unit_lookup.entries.join(skipped_counts_df, "siren", "left").fillna(
        {"rows_skipped": 0}
    )
