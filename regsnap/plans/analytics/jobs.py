"""Read-only analytics jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from regsnap.plans.analytics import closure_risk, communes, segments, timelines
from regsnap.plans.models.staging import filter_active, build_staging
from regsnap.settings import TRAINING_MONTH
from regsnap.sources.dataset import read_raw


def _read_active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_active(build_staging(read_raw(spark, data_dir)))


def commune_dominant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent activity per commune and month."""
    return communes.get_dominant_activity(_read_active_rows(spark, data_dir))


def commune_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes by active establishments per month and company category."""
    return communes.get_top_communes(_read_active_rows(spark, data_dir))


def commune_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each commune's monthly change in active establishments into entries and exits."""
    return communes.compute_monthly_flows(_read_active_rows(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct establishments, employers and legal units from commune up to grand total."""
    return communes.build_geography_rollup(_read_active_rows(spark, data_dir))


def legal_unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise active establishments per legal unit and month, with the head office if unique."""
    return communes.legal_units(_read_active_rows(spark, data_dir))


def establishment_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each establishment."""
    return timelines.get_current_state(read_raw(spark, data_dir))


def establishment_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the monthly snapshots into SCD Type 2 validity periods."""
    return timelines.build_validity_periods(read_raw(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the establishments that appeared, vanished, closed, reopened or changed each month."""
    return timelines.changes(read_raw(spark, data_dir))


def creation_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of establishments still active in each creation-year cohort."""
    return timelines.compute_cohort_survival(read_raw(spark, data_dir))


def closure_risk_model(
    spark: SparkSession, data_dir: str, month: tuple[int, int] = TRAINING_MONTH
) -> DataFrame:
    """Score the establishments active in a month by their risk of closing within six months."""
    return closure_risk.predict_closure_risk(read_raw(spark, data_dir), *month)


def commune_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the communes into four segments by activity mix."""
    return segments.cluster_communes_by_activity(_read_active_rows(spark, data_dir))
