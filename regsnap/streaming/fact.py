"""Streaming jobs that incrementally update the fact tables from raw rows."""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regsnap import schemas
from regsnap.functions.numbers import sum_where
from regsnap.functions.predicates import null_as_false
from regsnap.operators.lookup import Lookup
from regsnap.plans.models.fact import (
    count_daily_arrivals,
    get_daily_fact_table,
    is_loaded_before,
    mark_late_arrivals,
    merge_corrections,
)
from regsnap.plans.privacy.erasure import get_fact_model_with_erasures
from regsnap.sources.tables import AppendTable, IdempotencyKey
from regsnap.sources.warehouse import MONTH_LABEL, Warehouse
from regsnap.streaming.runner import start_stream

# Target rows per commit when loading a backlog in whole days. An interruption loses only one step.
ROWS_PER_STEP = 5_000_000_000

_STEPS_PER_BATCH = 2**32

_log = logging.getLogger(__name__)


def upsert_fact(
    raw_df: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest row per key into the current fact table, regardless of arrival order.

    The target table is the only state, so no row is dropped for arriving late.
    """

    def upsert_batch(batch_df: DataFrame, _: IdempotencyKey) -> None:
        model = get_fact_model_with_erasures(warehouse)
        merge_corrections(warehouse.current_fact, batch_df, model, only_newer=True)

    return start_stream(raw_df, warehouse, "fact_upsert", upsert_batch, every=every)


def arrival_log(warehouse: Warehouse) -> AppendTable:
    """Return the log of valid row counts and their arrival status per month and load date."""
    return warehouse.log("daily_arrivals", schemas.DAILY_ARRIVALS)


def _log_arrivals(
    log_table: AppendTable, batch_df: DataFrame, idempotency_key: IdempotencyKey
) -> DataFrame:
    """Flag late and out-of-order arrivals against all earlier ones, then log and return the entries."""
    history_df = log_table.rows().select(MONTH_LABEL, "load_date").distinct()
    max_load_date = history_df.agg(F.max("load_date")).first()[0]
    arrivals_df = count_daily_arrivals(batch_df).unionByName(
        history_df, allowMissingColumns=True
    )
    flagged_df = mark_late_arrivals(arrivals_df).filter(F.isnotnull("row_count"))
    flagged_df = flagged_df.withColumn(
        "out_of_order", null_as_false(F.col("load_date") < max_load_date)
    )
    entries_df = log_table.rows(log_table.append(flagged_df, idempotency_key))
    if out_of_order_count := entries_df.agg(
        sum_where(F.col("out_of_order"), "row_count")
    ).first()[0]:
        _log.warning(
            "%d rows came after rows of a later day; see %s",
            out_of_order_count,
            log_table.path,
        )
    return entries_df


def _day_range_filters(
    daily_counts: Sequence[tuple[date, int]], rows_per_step: int
) -> Iterator[Column]:
    """Yield load-time filters that group whole days into ranges of about ``rows_per_step`` rows."""
    first_day, row_count = None, 0
    for day, count in daily_counts:
        first_day, row_count = first_day or day, row_count + count
        if row_count >= rows_per_step or day == daily_counts[-1][0]:
            start, end = (
                datetime.combine(bound, time())
                for bound in (first_day, day + timedelta(1))
            )
            yield ~is_loaded_before(start) & is_loaded_before(end)
            first_day, row_count = None, 0


def increment_fact(
    raw_df: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    rows_per_step: int = ROWS_PER_STEP,
) -> StreamingQuery:
    """Emulate nightly incremental loads: append rows newer than every month loaded on earlier days.

    A micro-batch may span many days, in any order, or end partway through one, because each day is
    checked against a log of all earlier arrivals. The batch is committed in ascending date ranges
    and resumes after the last committed range. Rows with a load date older than one seen in an
    earlier batch cannot undo what was accepted for later days; they trigger a warning and are
    flagged ``out_of_order`` in the ``daily_arrivals`` log.
    """
    fact_table = get_daily_fact_table(warehouse)
    log_table = arrival_log(warehouse)

    def append_batch(batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        on_time_df = _log_arrivals(log_table, batch_df, batch_key).filter(
            ~F.col("late")
        )
        on_time_lookup = Lookup(
            on_time_df.select(MONTH_LABEL, "load_date"), MONTH_LABEL, "load_date"
        )
        daily_counts = sorted(
            on_time_df.groupBy("load_date").sum("row_count").collect()
        )
        dated_df = batch_df.withColumn("load_date", F.to_date("loaded_at"))
        model = get_fact_model_with_erasures(warehouse)
        for step_index, range_filter in enumerate(
            _day_range_filters(daily_counts, rows_per_step)
        ):
            step_key = IdempotencyKey(
                batch_key.writer, batch_key.sequence * _STEPS_PER_BATCH + step_index
            )
            if not fact_table.has_taken(step_key):
                fact_table.append(
                    on_time_lookup.keep(
                        model(dated_df.filter(range_filter), carry=["load_date"])
                    ),
                    step_key,
                )

    return start_stream(raw_df, warehouse, "fact_increment", append_batch, every=every)


def increment_report(warehouse: Warehouse) -> DataFrame:
    """Report each month's fact load date, rows loaded and late rows permanently skipped."""
    is_late = F.col("late")
    monthly_arrivals_df = (
        arrival_log(warehouse)
        .rows()
        .groupBy(MONTH_LABEL)
        .agg(
            F.min(F.when(~is_late, F.col("load_date"))).alias("loaded_on"),
            sum_where(is_late, "row_count").alias("rows_missed"),
        )
    )
    fact_counts_df = get_daily_fact_table(warehouse).rows().groupBy(MONTH_LABEL).count()
    return monthly_arrivals_df.join(fact_counts_df, MONTH_LABEL, "left").select(
        MONTH_LABEL,
        "loaded_on",
        F.zeroifnull("count").alias("rows_loaded"),
        "rows_missed",
    )
