"""Model build jobs that run on a data directory.

Jobs that take a ``cutoff`` update the fact table in the warehouse at ``root``. If the table does
not exist, they replay the load history by first building it from the rows loaded before the cutoff.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators.lookup import Lookup
from regsnap.operators.pii import tag_pii_columns
from regsnap.operators.reshape import union_all
from regsnap.operators.rules import run_rules
from regsnap.plans.models import fact, staging, staleness
from regsnap.plans.models.build import LAYERS, Build
from regsnap.plans.models.cycle import run_load_cycle, merge_deliveries
from regsnap.plans.models.fact import (
    FACT_KEY,
    LOAD_TIME_COLUMN,
    Model,
    build_fact,
    is_loaded_before,
)
from regsnap.plans.privacy.erasure import get_fact_model_with_erasures
from regsnap.plans.quality import suites
from regsnap.plans.quality.offenders import quarantine_invalid_rows
from regsnap.session import run_concurrently
from regsnap.settings import REPLAY_CUTOFF, RUN_DATE
from regsnap.sources.dataset import read_deliveries, read_raw, table_path
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import Table
from regsnap.sources.warehouse import FACT_TABLE, MONTH_LABEL, RAW_TABLE, Warehouse


def _get_fact_model(warehouse: Warehouse, data_dir: str) -> Model:
    """Return the fact model with erasures from both the target and source warehouses applied."""
    return get_fact_model_with_erasures(warehouse, Warehouse(warehouse.spark, data_dir))


def _get_or_build_fact(
    spark: SparkSession, data_dir: str, cutoff: datetime, root: str | None
) -> tuple[Table, DataFrame, Model]:
    """Return the fact table (built as of the cutoff if missing), the raw rows and the model."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse(spark, root)
    model = _get_fact_model(warehouse, data_dir)
    warehouse.fact.start_with(model(raw.filter(is_loaded_before(cutoff))))
    return warehouse.fact, raw, model


def _prepare_warehouse_and_deliveries(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Seed missing raw and fact tables from ``data_dir``; return the warehouse and deliveries."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse(spark, root)
    fact_source_df = warehouse.raw.rows() if warehouse.raw.exists() else raw
    deliveries, _, _ = run_concurrently(
        spark,
        partial(read_deliveries, spark, data_dir),
        partial(warehouse.raw.start_with, raw),
        partial(
            warehouse.fact.start_with,
            _get_fact_model(warehouse, data_dir)(fact_source_df),
        ),
    )
    return warehouse, deliveries


def staging_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the raw table and return its rows."""
    view = staging.publish_staging_view(spark, table_path(spark, data_dir, RAW_TABLE))
    return tag_pii_columns(view, staging.PII_COLUMNS)


def staging_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the raw rows rejected by staging and return them with their rejection reasons."""
    quarantine = Warehouse(spark, root).dropped_rows
    quarantine.replace(staging.dropped_rows(read_raw(spark, data_dir)))
    return quarantine.rows().select(
        "siren",
        "siret",
        "annee",
        "mois",
        "file_id",
        "bad_siret",
        "bad_year",
        "bad_month",
        "reason",
    )


def active_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the active, publicly diffusible staging rows that are eligible for reporting."""
    return staging.build_actives(staging.build_staging(read_raw(spark, data_dir)))


def commune_mart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Write the commune mart and return it sorted by descending establishment count."""
    warehouse = Warehouse(spark, root)
    Build(warehouse, read_raw(spark, data_dir), run_date).store_mart()
    return warehouse.mart.read().orderBy(F.desc("nb_etablissements"))


def fact_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fully refresh the fact table and return its rows without the load timestamp."""
    warehouse = Warehouse(spark, root)
    raw = read_raw(spark, data_dir)
    build_fact(
        warehouse.fact, raw, _get_fact_model(warehouse, data_dir), full_refresh=True
    )
    return warehouse.fact.rows().drop(LOAD_TIME_COLUMN)


def fact_incremental_run(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = REPLAY_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Load newer months into the fact table; ``run_no`` is 2 for new rows and 1 for the rest."""
    fact_table, raw, model = _get_or_build_fact(spark, data_dir, cutoff, root)
    run_timestamp = datetime.now(UTC)
    build_fact(fact_table, raw, partial(model, load_time=run_timestamp))
    run_no = (
        F.when(F.col(LOAD_TIME_COLUMN) == run_timestamp, 2).otherwise(1).alias("run_no")
    )
    return fact_table.read().select(
        FACT_KEY,
        MONTH_LABEL,
        "siret",
        "siren",
        "nic",
        "etat_etablissement",
        "est_actif",
        run_no,
    )


def fact_merge_corrections(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = REPLAY_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Upsert rows loaded at or after the cutoff into ``current_fact``; report each key's action."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse(spark, root)
    fact_table = warehouse.current_fact
    model = _get_fact_model(warehouse, data_dir)
    if not fact_table.exists():
        fact.merge_corrections(fact_table, raw.filter(is_loaded_before(cutoff)), model)
    actions_df = fact.merge_corrections(
        fact_table, raw.filter(~is_loaded_before(cutoff)), model
    )
    fact_df = fact_table.read().select(
        FACT_KEY, MONTH_LABEL, "siret", "etat_etablissement", "code_naf_etab", "file_id"
    )
    return fact_df.join(actions_df, FACT_KEY, "left").fillna({"merge_action": "kept"})


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = REPLAY_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Reload fact months with new rows since the cutoff and compare row counts before and after."""
    fact_table, raw, model = _get_or_build_fact(spark, data_dir, cutoff, root)
    counts_before = checkpoint(
        fact_table.read().groupBy(MONTH_LABEL).agg(F.count("*").alias("rows_before"))
    )
    is_reloaded = F.col(MONTH_LABEL).isin(
        fact.reload_late_months(fact_table, raw, cutoff, model)
    )
    count_aggs = F.count("*").alias("rows_after"), F.count_distinct("siret").alias(
        "sirets_after"
    )
    counts_after = fact_table.read().groupBy(MONTH_LABEL).agg(*count_aggs)
    return counts_before.join(counts_after, MONTH_LABEL).withColumn(
        "reloaded", is_reloaded
    )


def fact_staleness(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = REPLAY_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Report which months of the fact table would change under a full refresh.

    If ``root`` is not set and ``data_dir`` is a warehouse with a fact table, that table is used.
    """
    if not root and Warehouse(spark, data_dir).fact.exists():
        root = data_dir
    return staleness.classify_month_staleness(
        *_get_or_build_fact(spark, data_dir, cutoff, root)
    )


def fact_late_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write late-arriving rows skipped by incremental runs to a separate table and return them."""
    late_df = fact.find_late_rows(read_raw(spark, data_dir))
    stored_df = Warehouse(spark, root).store("late_rows", late_df)
    return stored_df.select(
        "siret", MONTH_LABEL, *fact.PROVENANCE_COLUMNS, "high_water", "month_in_fact"
    )


def nightly_build_and_test(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
    layers: Collection[str] = LAYERS,
    full_refresh: bool = False,
) -> DataFrame:
    """Build the models, run their tests, and count rows and test outcomes per layer."""
    raw = read_raw(spark, data_dir)
    raw_path = table_path(spark, data_dir, RAW_TABLE)
    source_warehouse = Warehouse(spark, data_dir)
    build = Build(
        Warehouse(spark, root),
        raw,
        run_date,
        raw_path,
        full_refresh,
        origins=[source_warehouse],
    )
    return build.run(layers).drop("status", "built_at")


def gated_build(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Run a gated build on all raw rows, and another on those that pass the source tests."""
    raw = read_raw(spark, data_dir)
    parent_warehouse = Warehouse(spark, root)

    def run_build(name: str, *, quarantine: bool) -> DataFrame:
        warehouse = Warehouse(spark, f"{parent_warehouse.root}/{name}")
        input_df = (
            quarantine_invalid_rows(raw, warehouse.table("quarantined_rows"))
            if quarantine
            else raw
        )
        log = Build(
            warehouse, input_df, run_date, origins=[Warehouse(spark, data_dir)]
        ).run_gated()
        stage = F.col("layer").alias("stage")
        return log.select(F.lit(name).alias("build"), stage, "status", "row_count")

    builds = partial(run_build, "all", quarantine=False), partial(
        run_build, "screened", quarantine=True
    )
    return union_all(run_concurrently(spark, *builds))


def monthly_load_cycle(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Load the deliveries into the raw, fact and mart tables and return monthly row counts."""
    return run_load_cycle(
        *_prepare_warehouse_and_deliveries(spark, data_dir, root), run_date
    )


def deliveries_merge_cycle(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the fact table, test it, and report each row's merge action."""
    warehouse, deliveries = _prepare_warehouse_and_deliveries(spark, data_dir, root)
    merge_deliveries(warehouse, deliveries)
    fact_df = warehouse.fact.rows()
    suites.record_run(
        warehouse.test_history, {FACT_TABLE: run_rules(fact_df, suites.FACT_RULES)}
    )
    action_lookup = Lookup(
        warehouse.corrections.rows().select(FACT_KEY, "merge_action"), FACT_KEY
    )
    output_columns = (
        "siret",
        "etat_etablissement",
        "code_naf_etab",
        "tranche_effectif",
    )
    report_df = action_lookup.join(
        fact_df.select(FACT_KEY, MONTH_LABEL, *output_columns), "left"
    )
    return report_df.fillna({"merge_action": "kept"})
