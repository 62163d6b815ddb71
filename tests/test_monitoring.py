"""Tests for the volume log, its views, anomaly detection and growth forecasts."""

from collections import Counter
from datetime import date, timedelta

from regsnap import schemas
from regsnap.plans.monitoring import trends, volume
from regsnap.sources.frames import records_to_df
from tests.made_up import make_raw_df, raw_row, count_values

TODAY = date(2026, 8, 5)


def make_volume_checks_df(spark, totals_by_table: dict[str, list[int]]):
    """Build a DataFrame with one volume check per table per day, ending on TODAY."""
    checks = [
        {
            "table_name": name,
            "check_date": TODAY - timedelta(days=days_ago),
            "total_rows": total,
        }
        for name, totals in totals_by_table.items()
        for days_ago, total in enumerate(reversed(totals))
    ]
    return records_to_df(spark, checks, schemas.MONITORING_VOLUME)


def test_log_retains_all_checks_and_view_shows_recent_checks(spark, warehouse):
    raw_df = make_raw_df(
        spark, [raw_row(code_postal=code) for code in (None, "[ND]", " [ND]")]
    )
    volume_log = warehouse.volume_checks
    old_check_df = volume.log_volume(volume_log, raw_df, TODAY - timedelta(days=8))
    assert old_check_df.first().pct_nd_code_postal == 66.67
    assert volume.publish_recent_checks(
        spark, volume_log.path, TODAY, "recent"
    ).isEmpty()

    week_ago = TODAY - timedelta(days=7)
    for check_date in (week_ago, TODAY, TODAY):
        volume.log_volume(volume_log, raw_df, check_date)
    assert [row.check_date for row in spark.table("recent").collect()] == [
        TODAY,
        TODAY,
        week_ago,
    ]
    assert volume_log.rows().dropna().count() == 4


def test_exactly_three_standard_deviations_is_normal_for_large_counts(spark):
    baseline = [-1, -1, -1, 0, 1, 1, 1]
    totals_by_table = {
        f"{offset}": [10**13 + n for n in (*baseline, offset)]
        for offset in (-4, -3, 3, 4)
    }
    today_df = trends.detect_anomalies(
        make_volume_checks_df(spark, totals_by_table)
    ).filter("baseline_days = 7")
    assert count_values(
        today_df, "table_name", "verdict", "baseline_stddev"
    ) == Counter(
        [
            ("-4", "drop", 1.0),
            ("-3", "normal", 1.0),
            ("3", "normal", 1.0),
            ("4", "spike", 1.0),
        ]
    )


def test_forecast_equal_to_ceiling_is_not_flagged(spark):
    checks_df = make_volume_checks_df(
        spark, {"reaches": [69, 70], "passes": [70, 71], "flat": [100] * 3}
    )
    forecasts_df = trends.forecast_growth(checks_df, TODAY, ceiling=100).drop(
        "days_used"
    )
    assert count_values(forecasts_df) == Counter(
        [
            ("reaches", 1.0, 100.0, False),
            ("passes", 1.0, 101.0, True),
            ("flat", 0.0, 100.0, False),
        ]
    )


def test_persistent_view_reflects_log_and_run_date(spark, warehouse):
    def get_view_dates() -> list[date]:
        return [row.check_date for row in spark.newSession().table("lasting").collect()]

    volume.set_up_monitoring(warehouse, "lasting")
    assert get_view_dates() == []
    run_dates = [date(2020, 1, day) for day in (1, 8, 9)]
    for run_date in (run_dates[0], run_dates[1], run_dates[1]):
        volume.run_daily_check(warehouse, run_date)
    volume.set_up_monitoring(warehouse, "lasting")
    assert get_view_dates() == [run_dates[1], run_dates[0]]
    volume.run_daily_check(warehouse, run_dates[2])
    assert get_view_dates() == [run_dates[2], run_dates[1]]
    volume.set_run_date(warehouse)
    assert get_view_dates() == []
