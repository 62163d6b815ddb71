"""Reports on the test result history, which may contain duplicate results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.numbers import sum_where
from regsnap.operators.ordering import collapse_consecutive_runs
from regsnap.operators.rules import ERROR, FAIL, PASS, WARN

TEST_KEY = ("model_name", "column_name", "kind")

_RESULT_ORDER = ("detected_at", "result_id")
_STATUS_BY_COUNT_COLUMN = {
    "passed": PASS,
    "warned": WARN,
    "failed": FAIL,
    "errored": ERROR,
}


def summarise_runs(results_df: DataFrame) -> DataFrame:
    """Return one row per run, with result counts by status and the most severe outcome."""
    status = F.col("status")
    deduplicated_df = results_df.select(
        "result_id", "run_id", "model_name", "status", "detected_at"
    ).distinct()
    runs_df = deduplicated_df.groupBy("run_id").agg(
        F.min("detected_at").alias("started_at"),
        F.count("*").alias("tests"),
        F.count_distinct("model_name").alias("models"),
        *[
            F.count_if(status == value).alias(name)
            for name, value in _STATUS_BY_COUNT_COLUMN.items()
        ],
        F.count_if(~status.isin(*_STATUS_BY_COUNT_COLUMN.values())).alias("skipped"),
    )
    outcome = F.when(F.col("failed") + F.col("errored") > 0, FAIL).when(
        F.col("warned") > 0, WARN
    )
    return runs_df.withColumn("outcome", outcome.otherwise(PASS))


def build_status_periods(results_df: DataFrame) -> DataFrame:
    """Collapse each test's consecutive results with the same status into numbered periods."""
    metrics = {
        "first_at": ("min", "detected_at"),
        "last_at": ("max", "detected_at"),
        "results": ("sum", "one"),
        "max_failures": ("max", "failures"),
    }
    deduplicated_df = results_df.select(
        *TEST_KEY, *_RESULT_ORDER, "status", "failures"
    ).distinct()
    periods_df = collapse_consecutive_runs(
        deduplicated_df.withColumn("one", F.lit(1)),
        TEST_KEY,
        _RESULT_ORDER,
        "status",
        metrics,
    )
    return periods_df.select(
        *TEST_KEY,
        F.col("stretch_no").cast("int").alias("period_no"),
        "status",
        *metrics,
        F.col("is_last").alias("is_latest"),
    )


def find_failing_models(results_df: DataFrame) -> DataFrame:
    """Return each ``model_name`` with a test whose latest result is a failure or an error."""
    is_failed = F.col("status").isin(FAIL, ERROR).alias("failed")
    latest_results_df = results_df.groupBy(*TEST_KEY).agg(
        F.max(F.struct(*_RESULT_ORDER, is_failed)).alias("latest")
    )
    return latest_results_df.filter("latest.failed").select("model_name").distinct()


def find_coverage_gaps(catalogue_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Count the tests, columns, tested columns and untested PII columns per catalogued model."""
    join_keys = ["model_name", "column_name"]
    test_counts_df = results_df.groupBy(join_keys).agg(
        F.count_distinct("kind").alias("kinds")
    )
    catalogue_counts_df = catalogue_df.groupBy(join_keys).agg(
        F.count("*").alias("entries"), F.count_if("pii").alias("personal")
    )
    is_tested = F.col("kinds").isNotNull()
    coverage_df = (
        catalogue_counts_df.join(test_counts_df, join_keys, "full")
        .groupBy("model_name")
        .agg(
            sum_where(is_tested, "kinds").alias("tests"),
            F.sum("entries").alias("column_count"),
            sum_where(is_tested, "entries").alias("tested_columns"),
            sum_where(~is_tested, "personal").alias("untested_pii_columns"),
        )
    )
    return coverage_df.filter(F.col("column_count").isNotNull())
