"""Roll back file loads from the raw table, keeping the rows recoverable for a retention period."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import utc_timestamp_lit
from regsnap.functions.predicates import is_empty_record
from regsnap.operators.lookup import Lookup
from regsnap.operators.update import delete_keys, delete_where
from regsnap.plans.ingestion.loading import filter_new_files
from regsnap.plans.privacy.erasure import redact_erased_units, get_erased_units
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import Table
from regsnap.sources.warehouse import Warehouse

RETENTION = timedelta(days=7)

# A removed file can be reloaded and removed again, so loaded_at is needed to identify the load.
_LOAD_KEY = ("file_id", "loaded_at")


def find_all_null_files(raw: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file that has only empty records due to a column mismatch."""
    files = raw.groupBy("file_id").agg(
        F.bool_and(is_empty_record()).alias("all_hollow")
    )
    return files.filter("all_hollow").select("file_id")


def _build_file_lookup(files: DataFrame) -> Lookup:
    return Lookup(files.select("file_id").distinct(), "file_id")


def remove_files(warehouse: Warehouse, files: DataFrame) -> int:
    """Move the given files' rows from the raw table to ``removed_rows`` and return the row count.

    Rows are copied before they are deleted, so a failure in between leaves them in both tables.
    """
    raw_table = warehouse.raw
    removed_table = warehouse.removed_rows
    raw_table.recover()
    file_lookup = _build_file_lookup(files).facing(raw_table.rows())
    if not file_lookup.count:
        return 0
    df = file_lookup.keep(raw_table.rows())
    if removed_table.exists():
        df = Lookup(
            file_lookup.keep(removed_table.rows().select(*_LOAD_KEY).distinct()),
            *_LOAD_KEY
        ).exclude(df)
    removed_table.append(df.withColumn("removed_at", utc_timestamp_lit()))
    return delete_keys(raw_table, file_lookup)


def restore_rows(warehouse: Warehouse, removed_df: DataFrame) -> None:
    """Atomically append the removed rows of files that are missing from the raw table.

    A file that was removed more than once is restored from its latest removal. Units erased in
    the warehouse are redacted before anything is written.
    """
    latest_removals = checkpoint(
        removed_df.groupBy("file_id").agg(F.max("removed_at").alias("removed_at"))
    )
    missing_files = Lookup(
        filter_new_files(warehouse.raw, latest_removals), "file_id", "removed_at"
    )
    if missing_files.count:
        warehouse.raw.append(
            redact_erased_units(
                missing_files.keep(removed_df), get_erased_units(warehouse)
            )
        )


def restore_files(warehouse: Warehouse, files: DataFrame | None = None) -> int:
    """Restore the given files (default: all) to the raw table; return their removed-row count."""
    removed_table = warehouse.removed_rows
    removed_table.recover()
    file_lookup = _build_file_lookup(
        removed_table.rows() if files is None else files
    ).facing(removed_table.rows())
    restore_rows(warehouse, file_lookup.keep(removed_table.rows()))
    return delete_keys(removed_table, file_lookup)


def purge_removed_rows(
    removed_table: Table,
    raw: DataFrame,
    run_date: date,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Permanently delete removed rows whose retention period expired before the run date.

    Returns:
        One row per file with ``rows_purged``, ``rows_kept``, the ``next_expiry`` of the kept rows,
        and ``state``: ``in_raw`` if the file was reloaded, otherwise ``recoverable`` or ``gone``.
    """
    counts_before = checkpoint(
        removed_table.rows().groupBy("file_id").agg(F.count("*").alias("rows_before"))
    )
    retention_cutoff = utc_timestamp_lit(datetime.combine(run_date, time()) - retention)
    delete_where(removed_table, F.col("removed_at") < retention_cutoff)
    counts_after = (
        removed_table.rows()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("rows_kept"),
            (F.min("removed_at") + retention).alias("next_expiry"),
        )
    )
    loaded_files = raw.select("file_id", F.lit(True).alias("in_raw")).distinct()
    file_stats = counts_before.join(counts_after, "file_id", "left").join(
        loaded_files, "file_id", "left"
    )
    rows_kept = F.zeroifnull("rows_kept")
    state = (
        F.when(F.col("in_raw"), "in_raw")
        .when(rows_kept > 0, "recoverable")
        .otherwise("gone")
    )
    return file_stats.select(
        "file_id",
        (F.col("rows_before") - rows_kept).alias("rows_purged"),
        rows_kept.alias("rows_kept"),
        "next_expiry",
        state.alias("state"),
    )


def undo_hollow_loads(warehouse: Warehouse) -> int:
    """Remove every file that has only empty records and return the number of rows removed."""
    warehouse.raw.recover()
    return remove_files(warehouse, find_all_null_files(warehouse.raw.rows()))


def build_removal_report(warehouse: Warehouse) -> DataFrame:
    """Report the raw table's monthly row counts before and after file removals."""
    is_removed = F.col("removed")
    current_df = warehouse.raw.rows().withColumn("removed", F.lit(False))
    removed_df = warehouse.removed_rows.rows().withColumn("removed", F.lit(True))
    return (
        current_df.unionByName(removed_df.drop("removed_at"))
        .groupBy("annee", "mois")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(~is_removed).alias("rows_after"),
            F.count_distinct(F.when(is_removed, F.col("file_id"))).alias(
                "files_removed"
            ),
            F.count_if(~is_removed & is_empty_record()).alias("hollow_rows_left"),
        )
    )
