"""Anomaly detection, gap detection and growth forecasts for the volume check log.

The log is first reduced to one row per table and day, so window sizes are bounded by the number of
days. Sums and their products use 38-digit integers; only the reported metrics are floating point.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.numbers import to_wide_decimal
from regsnap.plans.quality.suites import MAX_ROW_COUNT

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
Z_SCORE_THRESHOLD = 3
FORECAST_DAYS = 30


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / denominator.cast("double")


def get_daily_totals(checks: DataFrame) -> DataFrame:
    """Return the latest ``total_rows`` per table and day, breaking ties by the larger total."""
    latest_total = F.max(F.struct("checked_at", "total_rows"))["total_rows"].alias(
        "total_rows"
    )
    return (
        checks.filter(F.isnotnull("total_rows"))
        .groupBy("table_name", "check_date")
        .agg(latest_total)
    )


def detect_anomalies(checks: DataFrame) -> DataFrame:
    """Classify each daily total by its z-score against the preceding two weeks."""
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy(F.unix_date("check_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    total = to_wide_decimal(F.col("total_rows"))
    daily_df = get_daily_totals(checks).select(
        "*",
        F.count("*").over(baseline_window).alias("n"),
        F.sum(total).over(baseline_window).alias("sum"),
        F.sum(total * total).over(baseline_window).alias("squares"),
    )
    n = F.col("n")
    # The deviation from the mean is scaled by n, and the variance by n * (n - 1).
    scaled_deviation = n * total - F.col("sum")
    scaled_variance = n * F.col("squares") - F.col("sum") * F.col("sum")
    has_baseline = n >= MIN_BASELINE_DAYS
    verdict = (
        F.when(~has_baseline, "unknown")
        .when(
            scaled_deviation * scaled_deviation * (n - 1)
            <= scaled_variance * n * Z_SCORE_THRESHOLD**2,
            "normal",
        )
        .when(scaled_deviation < 0, "drop")
        .otherwise("spike")
    )
    return daily_df.select(
        "table_name",
        "check_date",
        "total_rows",
        n.cast("int").alias("baseline_days"),
        F.when(has_baseline, _ratio(F.col("sum"), n)).alias("baseline_mean"),
        F.when(has_baseline, F.sqrt(_ratio(scaled_variance, n * (n - 1)))).alias(
            "baseline_stddev"
        ),
        verdict.alias("verdict"),
    )


def find_missed_checks(checks: DataFrame, run_date: date) -> DataFrame:
    """Return date ranges without a check, from each table's first check through the run date."""
    check_dates_df = checks.filter(F.col("check_date") <= run_date).select(
        "table_name", "check_date"
    )
    next_check_date = F.lead("check_date").over(
        Window.partitionBy("table_name").orderBy("check_date")
    )
    gaps_df = check_dates_df.distinct().select(
        "table_name",
        F.date_add("check_date", 1).alias("first_missed"),
        F.coalesce(F.date_sub(next_check_date, 1), F.lit(run_date)).alias(
            "last_missed"
        ),
    )
    return gaps_df.filter(F.col("first_missed") <= F.col("last_missed")).select(
        "*",
        (F.datediff("last_missed", "first_missed") + 1).alias("missed_days"),
        (F.col("last_missed") == run_date).alias("still_open"),
    )


def forecast_growth(
    checks: DataFrame, run_date: date, ceiling: int = MAX_ROW_COUNT
) -> DataFrame:
    """Fit a least-squares line to each table's positive totals and extrapolate thirty days ahead.

    Days are measured relative to the forecast date, so the forecast is the line's intercept.
    """
    x = to_wide_decimal(
        F.datediff("check_date", F.lit(run_date + timedelta(days=FORECAST_DAYS)))
    )
    y = to_wide_decimal(F.col("total_rows"))
    n = F.count("*")
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    regression_df = (
        get_daily_totals(checks)
        .filter(F.col("total_rows") > 0)
        .groupBy("table_name")
        .agg(
            n.cast("int").alias("days_used"),
            (n * sum_xx - sum_x * sum_x).alias("scale"),
            (n * sum_xy - sum_x * sum_y).alias("slope"),
            (sum_y * sum_xx - sum_x * sum_xy).alias("intercept"),
        )
    )
    return regression_df.filter(F.col("days_used") >= 2).select(
        "table_name",
        "days_used",
        _ratio(F.col("slope"), F.col("scale")).alias("rows_per_day"),
        _ratio(F.col("intercept"), F.col("scale")).alias("forecast_rows"),
        (F.col("intercept") > F.col("scale") * ceiling).alias("over_ceiling"),
    )
