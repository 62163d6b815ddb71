"""Streaming aggregations that maintain running counts of raw rows.

No watermark is set, because late data must always be counted. The state still stays small, with
one entry per day, or per commune and month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regsnap.operators.merge import DuplicatePolicy, MergeRules, merge
from regsnap.plans.models.mart import (
    rename_month_columns,
    build_establishment_count_aggs,
    filter_mart_eligible,
)
from regsnap.plans.models.staging import build_actives, build_staging
from regsnap.plans.monitoring.volume import (
    build_volume_count_aggs,
    build_volume_metrics,
)
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import Table, IdempotencyKey
from regsnap.sources.warehouse import Warehouse
from regsnap.streaming.runner import BatchHandler, start_stream

# Null-safe merge key: identifies a group even if one of its grouping values is null.
GROUP_KEY = "group_key"


def _make_upsert_handler(table: Table, group_cols: Sequence[str]) -> BatchHandler:
    """Return a handler that upserts the groups updated by a micro-batch.

    The values are running totals, so replaying a batch is idempotent.
    """
    rules = MergeRules([GROUP_KEY], duplicates=DuplicatePolicy.KEEP_ALL)

    def upsert_batch(updates_df: DataFrame, _: IdempotencyKey) -> None:
        # Checkpoint the batch: reading it twice would load and commit the streaming state twice.
        merge(
            table,
            checkpoint(
                updates_df.withColumn(GROUP_KEY, F.to_json(F.struct(*group_cols)))
            ),
            rules,
        )

    return upsert_batch


def count_communes(
    raw_df: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the mart's counts per commune code and month in the ``commune_counts`` table."""
    group_cols = ("code_commune", "annee", "mois")
    counts_df = (
        rename_month_columns(filter_mart_eligible(build_actives(build_staging(raw_df))))
        .groupBy(*group_cols)
        .agg(*build_establishment_count_aggs())
    )
    handler = _make_upsert_handler(warehouse.commune_counts, group_cols)
    return start_stream(
        counts_df, warehouse, "communes", handler, every=every, output_mode="update"
    )


def count_daily_volume(
    raw_df: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain volume metrics per load date in the ``daily_volume`` table."""
    daily_df = raw_df.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        *build_volume_count_aggs()
    )
    daily_df = daily_df.select(
        "load_date", *build_volume_metrics(), F.year("load_date").alias("load_year")
    )
    handler = _make_upsert_handler(warehouse.daily_volume, ["load_date"])
    return start_stream(
        daily_df, warehouse, "daily_volume", handler, every=every, output_mode="update"
    )
