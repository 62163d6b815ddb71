"""Exactly-once file ingestion, driven by file notifications or by watching a landing folder."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regsnap import schemas
from regsnap.functions.dates import utc_timestamp_lit
from regsnap.operators.conform import (
    accepted,
    conform_to_schema,
    is_rejected,
    get_rejected_rows,
)
from regsnap.operators.lookup import Lookup
from regsnap.operators.reshape import union_all
from regsnap.plans.ingestion.audits import filter_arrival_events
from regsnap.plans.ingestion.loading import conform_deliveries, get_loaded_file_ids
from regsnap.plans.privacy.erasure import redact_erased_units, get_erased_units
from regsnap.session import run_concurrently
from regsnap.sources import landing
from regsnap.sources.frames import records_to_df
from regsnap.sources.tables import BATCH, AppendTable, IdempotencyKey
from regsnap.sources.warehouse import Warehouse
from regsnap.streaming.runner import start_stream

# A batch's file paths are held in memory, so files beyond this limit wait for the next batch.
FILES_PER_BATCH = 10_000

_MISSING = "missing"
_COUNTS = ("rows_loaded", "rows_rejected")

_log = logging.getLogger(__name__)


def _build_history_entries(files: DataFrame, conformed: DataFrame) -> DataFrame:
    """Add row counts and a load outcome per file. Files without rows keep their ``outcome``."""
    counts = conformed.groupBy("file_id").agg(
        F.count_if(~is_rejected()).alias("rows_loaded"),
        F.count_if(is_rejected()).alias("rows_rejected"),
    )
    has_loaded, has_rejected = (F.col(name) > 0 for name in _COUNTS)
    outcome = (
        F.when(has_loaded & has_rejected, "partially_loaded")
        .when(has_loaded, "loaded")
        .when(has_rejected, "load_failed")
        .otherwise(F.col("outcome"))
    )
    files_with_counts = files.join(counts, "file_id", "left").fillna(0, _COUNTS)
    return files_with_counts.withColumns(
        {"outcome": outcome, "loaded_at": utc_timestamp_lit()}
    )


def _append_conformed_rows(
    warehouse: Warehouse, conformed: DataFrame, idempotency_key: IdempotencyKey
) -> None:
    """Redact erased units, then append each row to the raw table or the rejected rows table."""
    redacted = redact_erased_units(conformed, get_erased_units(warehouse))
    accepted_rows = accepted(redacted).withColumn("loaded_at", utc_timestamp_lit())
    warehouse.raw.append(warehouse.raw.strays_apart(accepted_rows), idempotency_key)
    if not get_rejected_rows(conformed).isEmpty():
        warehouse.rejected_rows.append(get_rejected_rows(redacted), idempotency_key)


def get_latest_outcomes(load_history: AppendTable) -> DataFrame:
    """Return the latest load history entry for each file."""
    latest = F.max(F.struct(BATCH, "outcome", *_COUNTS)).alias("last")
    return (
        load_history.read()
        .groupBy("file_id")
        .agg(latest)
        .select("file_id", "last.*")
        .drop(BATCH)
    )


def _get_pending_files(warehouse: Warehouse, notifications: DataFrame) -> Lookup:
    """Return notified files with no final history entry, marked as already loaded or missing."""
    finalised = warehouse.load_history.rows().filter(F.col("outcome") != _MISSING)
    loaded_ids = get_loaded_file_ids(warehouse.raw, notifications)
    files = (
        notifications.groupBy("file_id")
        .agg(F.min("file_path").alias("file_path"))
        .join(finalised, "file_id", "left_anti")
        .join(
            loaded_ids.withColumn("outcome", F.lit("already_loaded")), "file_id", "left"
        )
    )
    return Lookup(files.fillna({"outcome": _MISSING}), "file_id")


def load_notified_files(
    events: DataFrame,
    deliveries: Callable[[], Mapping[str, DataFrame]],
    warehouse: Warehouse,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Load the files named in an event stream, retrying missing ones on their next notification.

    A batch's history entries are written before its data and serve as a write-ahead log, so a
    resumed batch loads the same files and reports the same outcomes.

    Args:
        events: The stream of file events.
        deliveries: Returns the delivered rows by schema; called per batch to pick up new files.
        warehouse: Holds the raw table, the rejected rows and the load history.
        every: The trigger interval, as in :func:`start_stream`.
    """
    history = warehouse.load_history

    def process_batch(
        notifications: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        pending_files, conformed = run_concurrently(
            warehouse.spark,
            lambda: _get_pending_files(warehouse, notifications),
            lambda: conform_deliveries(deliveries()),
        )
        pending_rows = pending_files.join(conformed).filter(
            F.col("outcome") == _MISSING
        )
        load_plan = history.rows(
            history.append(
                _build_history_entries(pending_files.entries, pending_rows),
                idempotency_key,
            )
        )
        has_rows = F.col("rows_loaded") + F.col("rows_rejected") > 0
        files_to_load = Lookup(load_plan.filter(has_rows).select("file_id"), "file_id")
        if files_to_load.count:
            _append_conformed_rows(
                warehouse, files_to_load.keep(conformed), idempotency_key
            )

    return start_stream(
        filter_arrival_events(events),
        warehouse,
        "notified_files",
        process_batch,
        every=every,
    )


def _read_landing_files(
    spark: SparkSession,
    schema_groups: Sequence[Sequence[str]],
    corrupt_paths: Collection[str],
) -> tuple[DataFrame, DataFrame | None]:
    """Return all files, initially marked empty or unreadable, and the conformed rows.

    The conformed rows are ``None`` if no file is readable.
    """
    provenance_columns = [
        F.lit("landing").alias("delivery"),
        F.xxhash64(landing.source_file_path()).alias("file_id"),
        (F.col("_metadata.row_index") + 1).alias("row_no"),
    ]
    conformed_dfs = []
    unreadable_paths = set(corrupt_paths)
    for paths in schema_groups:
        valid_paths = [path for path in paths if path not in corrupt_paths]
        if (
            valid_paths
            and (df := landing.read_schema_group(spark, valid_paths)) is not None
        ):
            conformed_dfs.append(
                conform_to_schema(df, schemas.SOURCE, provenance_columns)
            )
        else:
            unreadable_paths.update(paths)
    for path in sorted(unreadable_paths):
        _log.warning("skipping the unreadable file %s", path)
    file_records = [
        {
            "file_path": path,
            "outcome": "unreadable" if path in unreadable_paths else "empty",
        }
        for paths in schema_groups
        for path in paths
    ]
    files = records_to_df(spark, file_records, schemas.LOAD_HISTORY)
    files = files.select(
        F.xxhash64("file_path").alias("file_id"), "file_path", "outcome"
    )
    return files, union_all(conformed_dfs) if conformed_dfs else None


def _load_landing_batch(
    warehouse: Warehouse, paths: Sequence[str], idempotency_key: IdempotencyKey
) -> None:
    """Load one batch of files, writing its history entries last to mark it as complete."""
    spark = warehouse.spark
    schema_groups = landing.group_by_schema(spark, paths)

    def find_corrupt_paths() -> set[str]:
        return {
            path
            for group in schema_groups
            for path in landing.find_corrupt_files(spark, group)
        }

    def load_excluding(corrupt_paths: Collection[str]) -> None:
        files, conformed = _read_landing_files(spark, schema_groups, corrupt_paths)
        if conformed is None:
            entries = files.withColumns(
                dict.fromkeys(_COUNTS, F.lit(0)) | {"loaded_at": utc_timestamp_lit()}
            )
        else:
            _append_conformed_rows(warehouse, conformed, idempotency_key)
            entries = _build_history_entries(files, conformed)
        warehouse.load_history.append(entries, idempotency_key)

    # Detecting corruption in a file with a valid footer takes an extra scan, so only do it after a
    # load fails, or when resuming one that may have failed.
    is_resumed = warehouse.raw.batch_of(idempotency_key) is not None
    try:
        load_excluding(find_corrupt_paths() if is_resumed else ())
    except landing.SPARK_ERRORS:
        if is_resumed or not (corrupt_paths := find_corrupt_paths()):
            raise
        load_excluding(corrupt_paths)


def load_landing_folder(
    folder: str,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each new Parquet file under the folder, leaving the source file in place.

    Files may differ in schema. Unreadable files are recorded as ``unreadable`` in the load history
    and do not block the others. A file's id is a hash of its path, so a repaired file needs a new
    name. Rows of units that the warehouse has erased are redacted before they are written.

    Args:
        folder: The landing folder. Files must be complete when they appear in it.
        warehouse: Holds the raw table, the rejected rows and the load history.
        every: The trigger interval, as in :func:`start_stream`.
        files_per_batch: The maximum number of files per micro-batch.
    """
    history = warehouse.load_history
    checkpoint = warehouse.stream_checkpoint("landing_folder")

    def process_batch(
        non_empty_files: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        all_files = non_empty_files.union(
            landing.find_zero_byte_files(
                non_empty_files, checkpoint, idempotency_key.sequence
            )
        )
        # Checking the load history prevents duplicate loads even if the checkpoint is lost.
        new_files = all_files.join(history.rows(), "file_path", "left_anti")
        if paths := [row.file_path for row in new_files.collect()]:
            _load_landing_batch(warehouse, paths, idempotency_key)

    file_stream = landing.watch_folder(warehouse.spark, folder, files_per_batch)
    return start_stream(
        file_stream, warehouse, "landing_folder", process_batch, every=every
    )
