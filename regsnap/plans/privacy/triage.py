"""Triage open privacy requests before processing them.

Requests are matched on the exact siren, so a request whose siren contains spaces or is missing its
leading zeros would be logged as processed without affecting any rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.text import is_full_match
from regsnap.operators.lookup import Lookup
from regsnap.plans.privacy.erasure import get_requested_units
from regsnap.vocabulary import SIREN_LENGTH

# GDPR time limit for responding to a request.
RESPONSE_DEADLINE_MONTHS = 1


def _normalise_siren(column: str) -> Column:
    """Strip non-digits and zero-pad to siren length; return null for no digits or too many."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    has_valid_length = is_full_match(digits, f"[0-9]{{1,{SIREN_LENGTH}}}")
    return F.when(has_valid_length, F.lpad(digits, SIREN_LENGTH, "0"))


def triage_requests(
    requests_df: DataFrame, raw_df: DataFrame, run_date: date
) -> DataFrame:
    """Return each request's deadline and ``finding``: ``found``, ``misspelt`` or ``unknown``.

    ``matched_siren`` is the unit matched exactly or after normalisation, and ``raw_rows`` counts
    that unit's rows.
    """
    normalised_df = requests_df.withColumn("tidied", _normalise_siren("siren"))
    candidate_lookup = get_requested_units(
        normalised_df.select(F.explode(F.array("siren", "tidied")).alias("siren"))
    )
    exact_lookup = Lookup(
        candidate_lookup.keep(raw_df.select("siren")).groupBy("siren").count(), "siren"
    )
    normalised_lookup = Lookup(
        exact_lookup.entries.toDF("tidied", "tidied_count"), "tidied"
    )

    def choose_by_match(if_found: Column | str, if_misspelt: Column | str) -> Column:
        return F.when(F.isnotnull("count"), if_found).when(
            F.isnotnull("tidied_count"), if_misspelt
        )

    due_on = F.add_months(F.to_date("requested_at"), RESPONSE_DEADLINE_MONTHS)
    return normalised_lookup.join(
        exact_lookup.join(normalised_df, "left"), "left"
    ).select(
        "request_id",
        "kind",
        "siren",
        choose_by_match("found", "misspelt").otherwise("unknown").alias("finding"),
        choose_by_match(F.col("siren"), F.col("tidied")).alias("matched_siren"),
        F.coalesce("count", "tidied_count", F.lit(0)).alias("raw_rows"),
        due_on.alias("due_on"),
        (due_on < run_date).alias("overdue"),
    )
