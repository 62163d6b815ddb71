"""Streaming jobs that run against a data directory.

Each job streams a table until all available data is processed, then returns the stored output.
Rerunning with the same ``root`` resumes from the checkpoint and processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regsnap.plans.models.fact import FACT_KEY, PROVENANCE_COLUMNS
from regsnap.plans.privacy.reports import summarise_erasures_by_unit
from regsnap.sources.dataset import (
    read_deliveries,
    read_table,
    stream_table,
    create_warehouse_with_raw,
)
from regsnap.sources.warehouse import MONTH_LABEL, RAW_TABLE, Warehouse
from regsnap.streaming import aggregates, fact, ingestion, privacy, repeats


def ingest_notified_files_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each notified file into a copy of the raw table and return its load outcome."""
    warehouse = create_warehouse_with_raw(spark, data_dir, root)
    events = stream_table(spark, data_dir, "file_events")
    deliveries = partial(read_deliveries, spark, data_dir)
    ingestion.load_notified_files(events, deliveries, warehouse).awaitTermination()
    return ingestion.get_latest_outcomes(warehouse.load_history)


def stream_fact_increment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the fact table incrementally by load date and report the rows loaded per month."""
    # Files may not be listed in load-time order, so use a single batch, which orders its own days.
    raw = stream_table(spark, data_dir, RAW_TABLE, batch_bytes=None)
    warehouse = Warehouse(spark, root)
    fact.increment_fact(raw, warehouse).awaitTermination()
    return fact.increment_report(warehouse)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert incoming rows and corrections, keeping one current fact row per key."""
    raw = stream_table(spark, data_dir, RAW_TABLE)
    warehouse = Warehouse(spark, root)
    fact.upsert_fact(raw, warehouse).awaitTermination()
    return warehouse.current_fact.read().select(
        FACT_KEY,
        MONTH_LABEL,
        "siret",
        "etat_etablissement",
        "code_naf_etab",
        *PROVENANCE_COLUMNS
    )


def stream_commune_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the mart's commune counts as raw rows arrive."""
    raw = stream_table(spark, data_dir, RAW_TABLE)
    warehouse = Warehouse(spark, root)
    aggregates.count_communes(raw, warehouse).awaitTermination()
    return warehouse.commune_counts.read().drop(aggregates.GROUP_KEY)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Monitor row volume, establishment states and missing postcodes per load date."""
    raw = stream_table(spark, data_dir, RAW_TABLE)
    warehouse = Warehouse(spark, root)
    aggregates.count_daily_volume(raw, warehouse).awaitTermination()
    return warehouse.daily_volume.read().drop(aggregates.GROUP_KEY, "load_year")


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the raw stream, including rows from redelivered files."""
    raw = stream_table(spark, data_dir, RAW_TABLE)
    warehouse = Warehouse(spark, root)
    repeats.deduplicate_stream(raw, warehouse).awaitTermination()
    return warehouse.distinct_rows.rows().drop(repeats.DIGEST)


def stream_erasure_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply incoming erasure requests to a copy of the raw table and summarise them per siren."""
    warehouse = create_warehouse_with_raw(spark, data_dir, root)
    requests = stream_table(spark, data_dir, "privacy_requests")
    privacy.process_erasure_stream(requests, warehouse).awaitTermination()
    return summarise_erasures_by_unit(
        warehouse.served_requests.rows(), warehouse.raw.rows()
    )


def stream_erasure_suppression(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Redact incoming rows of previously erased units before writing them."""
    raw = stream_table(spark, data_dir, RAW_TABLE)
    warehouse = Warehouse(spark, root)
    read_audit_log = partial(read_table, spark, data_dir, "audit_log")
    privacy.suppress_erased_stream(raw, read_audit_log, warehouse).awaitTermination()
    id_columns = ("siren", "siret", "annee", "mois", "file_id")
    erasable_columns = ("statut_diffusion", "code_postal", "denomination_unite_legale")
    return warehouse.screened_rows.rows().select(
        *id_columns, *erasable_columns, "suppressed"
    )
