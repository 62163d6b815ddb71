"""Delivery audits that detect missing, unannounced, duplicate and future-dated files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import micros_between
from regsnap.functions.keys import (
    row_digest,
    aggregate_fingerprint,
    is_future,
    month_label,
)
from regsnap.functions.predicates import is_valid
from regsnap.operators.conform import accepted
from regsnap.schemas import SOURCE
from regsnap.sources.scratch import checkpoint
from regsnap.sources.warehouse import MONTH_LABEL


def filter_arrival_events(events_df: DataFrame) -> DataFrame:
    """Return the file creation events that have a file id."""
    return events_df.filter(
        (F.col("event_name") == "created") & F.col("file_id").isNotNull()
    )


def reconcile_files(events_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the load state and notification-to-load latency of each announced or loaded file."""
    notifications_df = (
        filter_arrival_events(events_df)
        .groupBy("file_id")
        .agg(
            F.count_distinct("event_id").alias("notices"),
            F.min("event_time").alias("announced_at"),
        )
    )
    loaded_df = raw_df.groupBy("file_id").agg(
        F.count("*").alias("raw_rows"), F.min("loaded_at").alias("first_loaded_at")
    )
    state = (
        F.when(F.col("raw_rows") == 0, "not_loaded")
        .when(F.col("notices") == 0, "unannounced")
        .otherwise("loaded")
    )
    files_df = notifications_df.join(loaded_df, "file_id", "full").fillna(
        {"notices": 0, "raw_rows": 0}
    )
    return files_df.select(
        "file_id",
        "notices",
        "raw_rows",
        "announced_at",
        "first_loaded_at",
        state.alias("state"),
        micros_between(F.col("announced_at"), F.col("first_loaded_at")).alias(
            "delay_micros"
        ),
    )


def detect_duplicate_files(raw_df: DataFrame) -> DataFrame:
    """Return one row per file, with the id of the earliest file that has identical rows.

    Each file is fingerprinted by summing its row digests. The sums are partially aggregated before
    the shuffle, which avoids shuffling raw rows or comparing files pairwise.
    """
    files_df = checkpoint(
        raw_df.withColumn("digest", row_digest(SOURCE.fields))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            aggregate_fingerprint("digest").alias("fingerprint"),
        )
    )
    original_file_id = F.min(F.struct("first_loaded_at", "file_id"))["file_id"].alias(
        "original_file_id"
    )
    return files_df.join(
        files_df.groupBy("fingerprint").agg(original_file_id), "fingerprint"
    ).select(
        "file_id",
        "row_count",
        "first_loaded_at",
        "original_file_id",
        (F.col("file_id") != F.col("original_file_id")).alias("resent"),
    )


def find_future_months(conformed_df: DataFrame, run_date: date) -> DataFrame:
    """Count the valid rows dated after the run date's month, per delivered file and month.

    A single such row would advance the fact table's high-water mark and block every real month.
    """
    future_df = accepted(conformed_df).filter(is_valid() & is_future(run_date))
    return future_df.groupBy(
        "delivery", "file_id", month_label().alias(MONTH_LABEL)
    ).agg(F.count("*").alias("row_count"), F.min("row_no").alias("first_row_no"))
