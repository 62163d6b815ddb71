"""Read-only profiling jobs over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regsnap.functions.predicates import is_valid
from regsnap.plans.models.staging import build_actives, build_staging
from regsnap.plans.profiling import cleaning, identifiers, nulls, repair, sketches
from regsnap.settings import RUN_DATE
from regsnap.sources.dataset import read_raw


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows that pass staging validation, without cleaning their values."""
    return read_raw(spark, data_dir).filter(is_valid())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate and placeholder count of each source column."""
    return nulls.null_profile(_read_valid_rows(spark, data_dir))


def null_cohort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's rows whose business columns are all null."""
    return nulls.count_null_cohorts(_read_valid_rows(spark, data_dir))


def null_cohort_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace empty records to their source files and check for populated rows with the same key."""
    return nulls.trace_all_null_rows(_read_valid_rows(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each combination of null columns."""
    return nulls.count_null_patterns(_read_valid_rows(spark, data_dir))


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose null rate drifts between consecutive snapshots."""
    return nulls.detect_null_rate_drift(_read_valid_rows(spark, data_dir))


def postcode_null_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the missing postcodes in staging by mutually exclusive cause."""
    return nulls.explain_missing_postcodes(build_staging(read_raw(spark, data_dir)))


def placeholder_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of placeholder cleaning on each cleaned column."""
    return cleaning.audit_placeholders(_read_valid_rows(spark, data_dir))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that staging converts to null, by file and reason."""
    return cleaning.audit_date_parsing(_read_valid_rows(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw table and the commune mart."""
    return cleaning.reconcile_layers(read_raw(spark, data_dir))


def identifier_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, malformed or inconsistent identifiers that pass staging."""
    return identifiers.find_invalid_identifiers(_read_valid_rows(spark, data_dir))


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated in the fact table."""
    return identifiers.find_grain_duplicates(_read_valid_rows(spark, data_dir))


def commune_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a commune into multiple groups in the mart."""
    return identifiers.find_commune_name_variants(
        build_staging(read_raw(spark, data_dir))
    )


def creation_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing creation dates from the epoch column."""
    return repair.resolve_creation_dates(_read_valid_rows(spark, data_dir))


def commune_age_repaired(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare mean establishment age per commune with and without repaired creation dates."""
    return repair.compare_commune_ages(_read_valid_rows(spark, data_dir), run_date)


def hollow_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each establishment's last known state and activity where the state is null."""
    return repair.forward_fill_missing_states(_read_valid_rows(spark, data_dir))


def approx_distinct_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct establishments and legal units per commune."""
    return sketches.estimate_distinct_per_commune(_read_valid_rows(spark, data_dir))


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate establishment age quantiles per company category and month."""
    return sketches.estimate_age_quantiles(
        build_actives(build_staging(read_raw(spark, data_dir))), run_date
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-null count, length range and estimated cardinality of each source column."""
    return sketches.estimate_column_cardinality(read_raw(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a source column, such as sentinels and hot keys."""
    return sketches.find_frequent_values(read_raw(spark, data_dir))
