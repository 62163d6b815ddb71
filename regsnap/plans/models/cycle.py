"""Load delivered files into the stored models by appending new months or upserting by key."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.keys import month_label
from regsnap.functions.predicates import is_valid
from regsnap.operators.conform import accepted
from regsnap.operators.merge import (
    MergeRules,
    keep_latest_in_slices,
    overwrite_keys,
    with_merge_actions,
)
from regsnap.plans.ingestion.loading import (
    conform_deliveries,
    filter_new_files,
    store_deliveries,
)
from regsnap.plans.models.build import Build
from regsnap.plans.models.fact import FACT_KEY, LOAD_TIME_COLUMN, create_empty_fact_df
from regsnap.plans.models.mart import rename_month_columns
from regsnap.plans.privacy.erasure import get_fact_model_with_erasures
from regsnap.session import run_concurrently
from regsnap.sources.tables import IdempotencyKey
from regsnap.sources.warehouse import MONTH_LABEL, Warehouse, month_folder

# Deduplicate delivered rows by key, keeping the last row of the latest file.
_DELIVERY_MERGE_RULES = MergeRules(
    [FACT_KEY], ("file_id", "row_no", "delivery"), stamps=[LOAD_TIME_COLUMN]
)

_MERGE_WRITER_ID = "merge_deliveries"


def _count_fact_rows_by_month(warehouse: Warehouse, count_column: str) -> DataFrame:
    fact_df = (
        warehouse.fact.read()
        if warehouse.fact.exists()
        else create_empty_fact_df(warehouse.spark)
    )
    return fact_df.groupBy(MONTH_LABEL).agg(F.count("*").alias(count_column))


def _join_on_month_label(*count_dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, MONTH_LABEL, "full"), count_dfs
    ).fillna(0)


def run_load_cycle(
    warehouse: Warehouse, deliveries: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Load the deliveries, append new months to the fact table and overwrite the mart.

    A cycle first persists its initial row counts, and each step derives its remaining work from the
    stored tables. A run with no new files therefore completes and reports on the previous cycle.
    Late-arriving rows are included in the mart but not in the fact table.

    Returns:
        Monthly counts of valid delivered rows, fact rows before and after the load, and mart rows
        and establishments.
    """
    month_col = month_label().alias(MONTH_LABEL)
    row_count = F.count("*")
    new_df = filter_new_files(warehouse.raw, conform_deliveries(deliveries))
    if not warehouse.cycle_start.exists() or not accepted(new_df).isEmpty():
        valid_df = accepted(new_df).filter(is_valid())
        delivered_counts_df = valid_df.groupBy(month_col).agg(
            row_count.alias("rows_delivered")
        )
        fact_counts_df = _count_fact_rows_by_month(warehouse, "fact_rows_before")
        warehouse.cycle_start.replace(
            _join_on_month_label(delivered_counts_df, fact_counts_df)
        )
    store_deliveries(warehouse, new_df)
    build = Build(warehouse, warehouse.raw.rows_by_month(), run_date)
    run_concurrently(warehouse.spark, build.store_fact, build.store_mart)

    mart_aggs = row_count.alias("mart_rows"), F.sum("nb_etablissements").alias(
        "mart_establishments"
    )
    return _join_on_month_label(
        warehouse.cycle_start.rows(),
        _count_fact_rows_by_month(warehouse, "fact_rows_after"),
        rename_month_columns(warehouse.mart.rows()).groupBy(month_col).agg(*mart_aggs),
    )


def _merge_last_load(warehouse: Warehouse) -> None:
    """Upsert the stored corrections if they are loaded into the raw table but not yet merged."""
    idempotency_key = warehouse.raw.last_ticket(_MERGE_WRITER_ID)
    if idempotency_key and not warehouse.fact.has_taken(idempotency_key):
        overwrite_keys(
            warehouse.fact, warehouse.corrections.rows(), FACT_KEY, idempotency_key
        )


def _get_affected_partitions(rows: DataFrame) -> tuple[set[int], set[str]]:
    """Return the raw and fact table partitions that the rows belong to, computed in one pass."""
    fact_partition = F.when(
        is_valid(), F.concat(F.lit(f"{MONTH_LABEL}="), month_label())
    )
    pairs = rows.select(month_folder(), fact_partition).distinct().collect()
    return {raw_month for raw_month, _ in pairs}, {
        partition for _, partition in pairs if partition
    }


def merge_deliveries(warehouse: Warehouse, deliveries: Mapping[str, DataFrame]) -> None:
    """Load the deliveries and upsert their valid rows into the fact table, regardless of month.

    The latest row for each key is persisted to the ``corrections`` table before the load, so if a
    run is interrupted between loading and merging, the next run completes the merge.
    """
    _merge_last_load(warehouse)
    new_df = filter_new_files(warehouse.raw, conform_deliveries(deliveries))
    raw_partitions, fact_partitions = _get_affected_partitions(accepted(new_df))
    if raw_partitions or not warehouse.corrections.exists():
        recency_columns = _DELIVERY_MERGE_RULES.recency
        fact_df = get_fact_model_with_erasures(warehouse)(
            accepted(new_df), carry=recency_columns
        )
        latest_df = keep_latest_in_slices(fact_df, _DELIVERY_MERGE_RULES).drop(
            *recency_columns
        )
        corrections_df = with_merge_actions(
            warehouse.fact, latest_df, FACT_KEY, fact_partitions
        )
        warehouse.corrections.replace(corrections_df)
    idempotency_key = IdempotencyKey(_MERGE_WRITER_ID, warehouse.raw.batches())
    store_deliveries(
        warehouse, new_df, ticket=idempotency_key, months=len(raw_partitions)
    )
    _merge_last_load(warehouse)
