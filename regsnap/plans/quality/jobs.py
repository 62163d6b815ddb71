"""Data quality jobs for a data directory. Test results and failing rows go to a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from regsnap.operators.rules import get_failing_rows, run_rules
from regsnap.plans.models.fact import fact_rows
from regsnap.plans.models.mart import aggregate_to_mart
from regsnap.plans.models.staging import build_actives, build_staging
from regsnap.plans.quality import history, offenders, suites
from regsnap.settings import RUN_DATE
from regsnap.sources.dataset import read_raw, read_table
from regsnap.sources.warehouse import RAW_TABLE, Warehouse


def _run_suite(layer: str, rows: DataFrame, root: str | None) -> DataFrame:
    """Run and record a layer's tests. Table-level tests report ``*`` as the column name."""
    results = {suites.MODEL_NAMES[layer]: run_rules(rows, suites.RULES_BY_LAYER[layer])}
    results_df = suites.record_run(
        Warehouse(rows.sparkSession, root).test_history, results
    )
    return results_df.fillna({"column_name": "*"}).select(
        "column_name", "kind", "severity", "rows_tested", "failures", "status"
    )


def quality_source_suite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run and record the seven raw table tests."""
    return _run_suite("raw", read_raw(spark, data_dir), root)


def quality_staging_suite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run and record the nine staging tests."""
    return _run_suite("staging", build_staging(read_raw(spark, data_dir)), root)


def quality_fact_suite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run and record the fourteen fact table tests.

    The tests run against the fact table stored at ``root``, or at ``data_dir`` if that is a
    warehouse. If neither exists, they run against the rows that a full refresh would write.
    """
    fact_tables = (Warehouse(spark, path).fact for path in (root, data_dir) if path)
    existing_table = next((table for table in fact_tables if table.exists()), None)
    fact_df = (
        existing_table.rows()
        if existing_table
        else fact_rows(read_raw(spark, data_dir))
    )
    return _run_suite("fact", fact_df, root)


def quality_mart_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the commune mart for non-null, well-formed codes and a unique grain."""
    return suites.run_mart_checks(
        aggregate_to_mart(
            build_actives(build_staging(read_raw(spark, data_dir))), RUN_DATE
        )
    )


def quality_completeness_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn on low completeness of state, postcode or creation date, overall and per month."""
    return suites.check_completeness(build_staging(read_raw(spark, data_dir)))


def quality_declared_rules(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the rules declared in ``quality_rules`` against the raw table and record the results."""
    rules_df = read_table(spark, data_dir, "quality_rules")
    results = suites.run_declared_rules(read_raw(spark, data_dir), rules_df)
    results_df = suites.record_run(
        Warehouse(spark, root).test_history, {RAW_TABLE: results}
    )
    return results_df.select("rule_id", "failures", "status")


def quality_failing_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store and return the failing raw rows, with one record per row and failed source test."""
    failing_df = get_failing_rows(read_raw(spark, data_dir), suites.SOURCE_RULES)
    stored_df = Warehouse(spark, root).store("failing_rows", failing_df)
    return stored_df.select(
        "column_name", "kind", "bad_value", "siret", "annee", "mois", "file_id"
    )


def quality_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table values that fail an accepted-values test."""
    return offenders.find_unexpected_values(read_raw(spark, data_dir))


def quality_file_gate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish or hold each loaded file and return the quality gate decisions."""
    warehouse = Warehouse(spark, root)
    published_table = warehouse.table("published_rows")
    held_table = warehouse.table("held_rows")
    return offenders.apply_quality_gate(
        read_raw(spark, data_dir), published_table, held_table
    )


def quality_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run in the test history by status."""
    return history.summarise_runs(read_table(spark, data_dir, "test_results"))


def quality_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each test started failing, was downgraded or recovered."""
    return history.build_status_periods(read_table(spark, data_dir, "test_results"))


def quality_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the models and PII columns that have no test coverage."""
    catalog_df = read_table(spark, data_dir, "model_columns")
    return history.find_coverage_gaps(
        catalog_df, read_table(spark, data_dir, "test_results")
    )
