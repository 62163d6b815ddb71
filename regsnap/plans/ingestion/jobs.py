"""Ingestion jobs that run on a data directory. Jobs that modify the raw table work on a copy."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators.conform import get_rejected_rows
from regsnap.operators.reshape import union_all
from regsnap.plans.ingestion import audits, export, loading, undo
from regsnap.session import run_concurrently
from regsnap.settings import RUN_DATE
from regsnap.sources.dataset import (
    read_deliveries,
    read_raw,
    read_table,
    create_warehouse_with_raw,
)
from regsnap.sources.warehouse import Warehouse


def _read_conformed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.conform_deliveries(read_deliveries(spark, data_dir))


def ingest_deliveries_batch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the delivered files not yet in the raw table and return the appended rows."""
    warehouse, conformed_df = run_concurrently(
        spark,
        lambda: create_warehouse_with_raw(spark, data_dir, root),
        lambda: _read_conformed_deliveries(spark, data_dir),
    )
    return loading.load_deliveries(warehouse, conformed_df)


def ingest_rejected_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine delivered rows that cannot be cast to the raw schema and report the bad values."""
    quarantine_table = Warehouse(spark, root).rejected_rows
    loading.append_new_files(
        quarantine_table, get_rejected_rows(_read_conformed_deliveries(spark, data_dir))
    )
    error_columns = ("bad_column", "bad_value", "bad_columns")
    return quarantine_table.rows().select(
        "delivery", "file_id", "row_no", "siret", *error_columns
    )


def ingest_column_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns match, change type, are missing or are extra in each delivered file."""
    return union_all(
        loading.build_column_match_report(delivery_df).select(
            F.lit(name).alias("delivery"), "*"
        )
        for name, delivery_df in read_deliveries(spark, data_dir).items()
    )


def ingest_future_months(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find delivered rows whose mistyped year would block incremental loads of the fact table."""
    return audits.find_future_months(
        _read_conformed_deliveries(spark, data_dir), run_date
    )


def ingest_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file arrival notifications with the files loaded into the raw table."""
    events_df = read_table(spark, data_dir, "file_events")
    return audits.reconcile_files(events_df, read_raw(spark, data_dir))


def raw_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate files whose entire content was already loaded under another id."""
    return audits.detect_duplicate_files(read_raw(spark, data_dir))


def raw_undo_hollow_loads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Roll back raw loads of files with unpopulated rows and report the impact on each month."""
    warehouse = create_warehouse_with_raw(spark, data_dir, root)
    undo.undo_hollow_loads(warehouse)
    return undo.build_removal_report(warehouse)


def raw_restore_files(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files: Sequence[int] | None = None,
) -> DataFrame:
    """Restore all removed files, or only the given file ids, and return the full raw table."""
    warehouse = create_warehouse_with_raw(spark, data_dir, root)
    warehouse.audit_log.start_with(read_table(spark, data_dir, "audit_log"))
    removed_df = read_table(spark, data_dir, "raw_removed")
    restore_df = (
        removed_df
        if files is None
        else removed_df.filter(F.col("file_id").isin(*files))
    )
    undo.restore_rows(warehouse, restore_df)
    return warehouse.raw.rows()


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    retention: timedelta = undo.RETENTION,
    root: str | None = None,
) -> DataFrame:
    """Purge removed rows past their retention period and report which files are recoverable."""
    removed_table = Warehouse(spark, root).removed_rows
    removed_table.start_with(read_table(spark, data_dir, "raw_removed"))
    return undo.purge_removed_rows(
        removed_table, read_raw(spark, data_dir), run_date, retention
    )


def snapshot_files_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the raw rows as monthly files and summarise their contents."""
    export_df = export.export_snapshots(
        read_raw(spark, data_dir), Warehouse(spark, root)
    )
    return export.summarise_export(export_df)
