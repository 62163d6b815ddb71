"""Monitoring jobs that run against a data directory."""

from datetime import date, timedelta
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.plans.ingestion.loading import conform_deliveries, load_deliveries
from regsnap.plans.monitoring import freshness, trends, volume
from regsnap.settings import RUN_DATE
from regsnap.sources.dataset import (
    read_deliveries,
    read_raw,
    read_table,
    table_path,
    create_warehouse_with_raw,
)
from regsnap.sources.warehouse import Warehouse

_CHECKS_TABLE = "monitoring_volume"


def volume_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Check the raw table's volume, append the result to a copy of the log and return the result."""
    log = Warehouse(spark, root).volume_checks
    log.start_with(read_table(spark, data_dir, _CHECKS_TABLE))
    return volume.log_volume(log, read_raw(spark, data_dir), run_date).drop(
        "checked_at"
    )


def volume_last_7_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the view of recent volume checks and return its rows, newest first."""
    return volume.publish_recent_checks(
        spark, table_path(spark, data_dir, _CHECKS_TABLE), run_date
    )


def monitoring_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Run a daily check, load the deliveries, run the next day's check and read the persistent view.

    The view is read from a new session. Its default name includes a hash of the warehouse root, so
    that the views of several warehouses can share a catalog.
    """
    warehouse = create_warehouse_with_raw(spark, data_dir, root)
    view = view or f"default.{volume.RECENT_VIEW}_{crc32(warehouse.root.encode()):08x}"
    warehouse.volume_checks.start_with(read_table(spark, data_dir, _CHECKS_TABLE))
    volume.set_up_monitoring(warehouse, view)
    volume.run_daily_check(warehouse, run_date)
    load_deliveries(warehouse, conform_deliveries(read_deliveries(spark, data_dir)))
    volume.run_daily_check(warehouse, run_date + timedelta(days=1))
    return (
        spark.newSession().table(view).drop("checked_at").orderBy(F.desc("check_date"))
    )


def volume_history_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the raw table's historical volume checks from its load timestamps."""
    return volume.backfill_checks(read_raw(spark, data_dir), run_date)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a monitored table's row count deviates from its recent baseline."""
    return trends.detect_anomalies(read_table(spark, data_dir, _CHECKS_TABLE))


def volume_missed_checks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the date ranges in which a table's check did not run."""
    return trends.find_missed_checks(
        read_table(spark, data_dir, _CHECKS_TABLE), run_date
    )


def volume_trend_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast whether each monitored table will exceed the row count limit in thirty days."""
    return trends.forecast_growth(read_table(spark, data_dir, _CHECKS_TABLE), run_date)


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each monthly snapshot arrived and how long it took to complete."""
    return freshness.summarise_snapshot_arrivals(read_raw(spark, data_dir))
