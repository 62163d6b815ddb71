"""Find invalid identifiers, duplicate keys and inconsistent names that pass staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.keys import row_digest, month_label
from regsnap.functions.text import is_full_match
from regsnap.operators.lookup import Lookup
from regsnap.operators.reshape import alias_columns
from regsnap.operators.rules import find_duplicate_keys
from regsnap.plans.models.fact import build_establishment_key
from regsnap.schemas import SOURCE
from regsnap.sources.scratch import checkpoint
from regsnap.sources.warehouse import MONTH_LABEL
from regsnap.vocabulary import NIC_LENGTH, SIREN_LENGTH, SIRET_LENGTH

_GRAIN = ("siren", "nic", "annee", "mois")


def _has_digits(column: str, length: int) -> Column:
    return is_full_match(F.col(column), f"[0-9]{{{length}}}")


def find_invalid_identifiers(df: DataFrame) -> DataFrame:
    """Find identifier combinations that are incomplete, malformed or inconsistent."""
    is_well_formed = (
        _has_digits("siren", SIREN_LENGTH)
        & _has_digits("nic", NIC_LENGTH)
        & _has_digits("siret", SIRET_LENGTH)
    )
    problem = (
        F.when(F.isnull("siren") | F.isnull("nic"), "missing")
        .when(~is_well_formed, "malformed")
        .when(F.col("siret") != F.concat("siren", "nic"), "mismatch")
    )
    return (
        df.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .groupBy("siren", "nic", "siret", "problem")
        .agg(
            F.count("*").alias("row_count"), F.min("loaded_at").alias("first_loaded_at")
        )
    )


def find_grain_duplicates(df: DataFrame) -> DataFrame:
    """Find duplicate fact keys and report whether their rows are identical or conflicting.

    The first pass shuffles only a hash of each key. Only rows with a duplicate hash are included
    in the distinct counts, which compare a content digest instead of 27 columns.
    """
    hashed_df = df.withColumn("key_hash", F.xxhash64(*_GRAIN))
    duplicate_hash_lookup = Lookup(
        find_duplicate_keys(hashed_df, ["key_hash"]), "key_hash", rows_per_key="count"
    )
    content_digest = row_digest(
        [column for column in SOURCE if column.name not in _GRAIN]
    )
    count_aggs = {
        "row_count": F.count("*"),
        "file_count": F.count_distinct("file_id"),
        "siret_count": F.count_distinct("siret"),
        "version_count": F.count_distinct("content"),
    }
    projected_df = hashed_df.select(
        "key_hash", *_GRAIN, "file_id", "siret", content_digest.alias("content")
    )
    return (
        duplicate_hash_lookup.keep(projected_df)
        .groupBy(*_GRAIN)
        .agg(*alias_columns(count_aggs))
        .filter(F.col("row_count") > 1)
        .withColumn(MONTH_LABEL, month_label())
        .select("siren", "nic", MONTH_LABEL, build_establishment_key(), *count_aggs)
    )


def find_commune_name_variants(staged_df: DataFrame) -> DataFrame:
    """Find commune names that differ from the most frequent name for their commune code.

    The mart groups by both name and code, so each variant splits the commune's rows.
    """
    named_df = staged_df.dropna(subset=["code_commune", "commune"])
    name_counts_df = named_df.groupBy("code_commune", "commune").agg(
        F.count("*").alias("row_count")
    )
    name_counts_df = checkpoint(name_counts_df)
    most_frequent_df = name_counts_df.groupBy("code_commune").agg(
        F.min(F.struct(-F.col("row_count"), "commune"))["commune"].alias("usual_name"),
        F.max("row_count").alias("usual_rows"),
    )
    joined_df = Lookup(most_frequent_df, "code_commune").join(name_counts_df)
    return joined_df.filter(F.col("commune") != F.col("usual_name"))
