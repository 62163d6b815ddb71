"""Track erasures across all warehouse layers and through the next load and rebuild."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.functions.text import in_clear
from regsnap.operators.lookup import Lookup
from regsnap.operators.reshape import union_all
from regsnap.plans.ingestion.loading import conform_deliveries, load_deliveries
from regsnap.plans.models.build import Build
from regsnap.plans.models.mart import rename_month_columns
from regsnap.plans.privacy import erasure
from regsnap.session import run_concurrently
from regsnap.sources.tables import IdempotencyKey
from regsnap.sources.warehouse import Warehouse


def erase_and_refresh_mart(
    warehouse: Warehouse,
    requests: DataFrame,
    run_date: date,
    policy: erasure.ErasurePolicy = erasure.RAW_POLICY,
) -> DataFrame:
    """Process erasure requests, rebuild the mart if it exists, and return the audit entries."""
    audit_entries_df = erasure.process_erasure_requests(
        warehouse, requests, policy=policy
    )
    if warehouse.mart.exists():
        Build.of(warehouse, run_date).store_mart()
    return audit_entries_df


def compute_monthly_exposure(warehouse: Warehouse, units: Lookup) -> DataFrame:
    """Return each layer's monthly totals and counts of rows that expose the units in cleartext."""

    def flag_exposed_rows(
        df: DataFrame, layer: str, policy: erasure.ErasurePolicy
    ) -> DataFrame:
        has_cleartext = F.greatest(*map(in_clear, policy.columns)).alias("shown")
        flagged_df = units.flag(
            df.select("annee", "mois", "siren", has_cleartext), "requested"
        )
        exposed_flag = (
            (F.col("shown") & F.col("requested")).cast("long").alias(f"{layer}_exposed")
        )
        return flagged_df.select(
            "annee", "mois", F.lit(1).alias(f"{layer}_rows"), exposed_flag
        )

    establishment_count = F.col("nb_etablissements").alias("mart_establishments")
    layer_dfs = [
        flag_exposed_rows(warehouse.raw.rows(), "raw", erasure.RAW_POLICY),
        flag_exposed_rows(
            rename_month_columns(warehouse.fact.rows()), "fact", erasure.FACT_POLICY
        ),
        rename_month_columns(warehouse.mart.rows()).select(
            "annee", "mois", establishment_count
        ),
    ]
    measures = [name for layer_df in layer_dfs for name in layer_df.columns[2:]]
    aligned_dfs = [
        layer_df.withColumns(
            {name: F.lit(0) for name in measures if name not in layer_df.columns}
        )
        for layer_df in layer_dfs
    ]
    return (
        union_all(aligned_dfs)
        .groupBy("annee", "mois")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def run_erasure_cycle(
    warehouse: Warehouse,
    requests: DataFrame,
    deliveries: Mapping[str, DataFrame],
    run_date: date,
) -> DataFrame:
    """Build, erase, then load and rebuild, logging :func:`compute_monthly_exposure` per ``stage``.

    Stages that are already logged are skipped, so an interrupted cycle resumes where it stopped.
    """
    log = warehouse.log("erasure_exposure", schemas.ERASURE_EXPOSURE)
    units = erasure.get_requested_units(erasure.filter_erasure_requests(requests))

    def build_models(*, full_refresh: bool) -> None:
        build = replace(Build.of(warehouse, run_date), full_refresh=full_refresh)
        run_concurrently(warehouse.spark, build.store_fact, build.store_mart)

    def load_and_rebuild() -> None:
        load_deliveries(warehouse, conform_deliveries(deliveries))
        build_models(full_refresh=True)

    stages = {
        "before": lambda: build_models(full_refresh=False),
        "erased": lambda: erase_and_refresh_mart(warehouse, requests, run_date),
        "reloaded": load_and_rebuild,
    }
    for stage_index, (stage, run_stage) in enumerate(stages.items()):
        if not log.has_taken(
            idempotency_key := IdempotencyKey("erasure_cycle", stage_index)
        ):
            run_stage()
            exposure_df = compute_monthly_exposure(warehouse, units)
            log.append(exposure_df.withColumn("stage", F.lit(stage)), idempotency_key)
    return log.rows()
