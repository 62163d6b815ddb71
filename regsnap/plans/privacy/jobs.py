"""Privacy jobs over a data directory. Jobs that erase or log data run on copies of the tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators.conform import get_rejected_rows
from regsnap.operators.reshape import union_all
from regsnap.plans.ingestion.loading import conform_deliveries
from regsnap.plans.models.fact import FACT_KEY, build_fact
from regsnap.plans.models.staging import build_actives, dropped_rows, build_staging
from regsnap.plans.privacy import catalogue, cycle, erasure, exposure, reports, triage
from regsnap.session import run_concurrently
from regsnap.settings import RUN_DATE
from regsnap.sources.dataset import (
    read_deliveries,
    read_raw,
    read_table,
    create_warehouse_with_raw,
)
from regsnap.sources.warehouse import MONTH_LABEL, Warehouse


def _read_privacy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "privacy_requests")


def privacy_request_triage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each open request's deadline and whether its siren is found, misspelt or unknown."""
    return triage.triage_requests(
        _read_privacy_requests(spark, data_dir), read_raw(spark, data_dir), run_date
    )


def erase_requested_units(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process and log all erasure requests, and return the updated raw table."""
    warehouse = create_warehouse_with_raw(spark, data_dir, root)
    erasure.process_erasure_requests(warehouse, _read_privacy_requests(spark, data_dir))
    return warehouse.raw.rows()


def erasure_audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the erasures on a copy of the audit log and return the new entries and messages."""
    audit_log = Warehouse(spark).audit_log
    audit_log.start_with(read_table(spark, data_dir, "audit_log"))
    requests_df = erasure.filter_erasure_requests(
        _read_privacy_requests(spark, data_dir)
    )
    erasure_counts_df = erasure.count_rows_to_erase(
        erasure.get_first_requests(requests_df), read_raw(spark, data_dir)
    )
    entries_df = erasure.build_audit_entries(
        requests_df, erasure_counts_df, audit_log.rows()
    )
    audit_log.append(entries_df)
    return entries_df.drop("effectue_par", "effectue_le")


def erasure_propagate_to_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Erase the requested units in the stored fact table and return the relevant columns."""
    warehouse = Warehouse(spark, root)
    build_fact(
        warehouse.fact,
        read_raw(spark, data_dir),
        erasure.get_fact_model_with_erasures(warehouse),
    )
    erasure.propagate_erasures(warehouse.fact, _read_privacy_requests(spark, data_dir))
    return warehouse.fact.read().select(
        FACT_KEY,
        MONTH_LABEL,
        "siren",
        "siret",
        "statut_diffusion",
        "code_postal",
        "denomination",
    )


def erasure_in_side_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply requested and previously logged erasures to the rejected, dropped and removed rows."""
    warehouse = Warehouse(spark, root)
    rejected_table = warehouse.rejected_rows
    dropped_table = warehouse.dropped_rows
    removed_table = warehouse.removed_rows
    conformed_df = conform_deliveries(read_deliveries(spark, data_dir))
    logged_sirens_df = erasure.get_logged_sirens(
        read_table(spark, data_dir, "audit_log")
    )
    requested_sirens_df = erasure.filter_erasure_requests(
        _read_privacy_requests(spark, data_dir)
    ).select("siren")
    unit_lookup, *_ = run_concurrently(
        spark,
        lambda: erasure.get_requested_units(
            requested_sirens_df.union(logged_sirens_df)
        ),
        lambda: rejected_table.start_with(get_rejected_rows(conformed_df)),
        lambda: dropped_table.start_with(dropped_rows(read_raw(spark, data_dir))),
        lambda: removed_table.start_with(read_table(spark, data_dir, "raw_removed")),
    )
    erasure.erase_in_side_tables(warehouse, unit_lookup)
    output_columns = (
        "file_id",
        "siren",
        "siret",
        "statut_diffusion",
        "code_postal",
        "commune",
    )
    return union_all(
        table.rows().select(
            F.lit(name).alias("side_table"),
            *output_columns,
            "denomination_unite_legale"
        )
        for name, table in {
            "rejected": rejected_table,
            "dropped": dropped_table,
            "removed": removed_table,
        }.items()
    )


def erasure_full_cycle(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Measure each layer's exposure before erasure, after erasure and after the next load."""
    warehouse = create_warehouse_with_raw(spark, data_dir, root)
    deliveries = read_deliveries(spark, data_dir)
    return cycle.run_erasure_cycle(
        warehouse, _read_privacy_requests(spark, data_dir), deliveries, run_date
    )


def erasure_mart_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the erasures would remove from the mart, per commune and month."""
    active_df = build_actives(build_staging(read_raw(spark, data_dir)))
    return reports.compute_mart_impact(
        active_df, _read_privacy_requests(spark, data_dir)
    )


def erasure_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the units logged as erased have no name or postcode left in the raw table."""
    audit_log_df = read_table(spark, data_dir, "audit_log")
    return reports.verify_erasures(read_raw(spark, data_dir), audit_log_df)


def subject_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw data held on each unit with a subject access request."""
    return reports.build_access_report(
        read_raw(spark, data_dir), _read_privacy_requests(spark, data_dir)
    )


def audit_log_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full audit log with row numbers, newest entry first."""
    return reports.number_audit_entries(read_table(spark, data_dir, "audit_log"))


def restricted_rows_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restricted units whose name or postcode was delivered unmasked."""
    return reports.find_restricted_leaks(read_raw(spark, data_dir))


def opposed_units_still_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that have opted out of publication but are still counted in the mart."""
    return exposure.find_opted_out_units_in_mart(
        build_staging(read_raw(spark, data_dir))
    )


def pii_masked_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the raw rows, masking the columns tagged as PII in the catalogue."""
    catalogue_df = read_table(spark, data_dir, "model_columns")
    masked_df = catalogue.mask_raw_rows(read_raw(spark, data_dir), catalogue_df)
    return Warehouse(spark, root).store("masked_establishments", masked_df)


def fact_pseudonymised_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the publishable fact rows for analysts, excluding all columns tagged as PII."""
    pseudonymised_df = exposure.pseudonymised_fact(read_raw(spark, data_dir))
    return Warehouse(spark, root).store("pseudonymised_fact", pseudonymised_df)


def export_singling_out_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many establishments remain re-identifiable in the pseudonymised fact table."""
    return exposure.compute_reidentification_risk(
        exposure.pseudonymised_fact(read_raw(spark, data_dir))
    )


def pii_value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, values and legal units with unmasked data in each PII column."""
    catalogue_df = read_table(spark, data_dir, "model_columns")
    return catalogue.build_pii_inventory(read_raw(spark, data_dir), catalogue_df)
