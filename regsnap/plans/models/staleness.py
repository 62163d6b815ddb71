"""Detect and repair months in which the stored fact table has drifted from the raw table.

Incremental runs never reprocess earlier months, so late-arriving rows, rolled-back loads and
erasures silently leave the fact table stale. Both sides are reduced to one fingerprint per month
before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.keys import row_digest, aggregate_fingerprint
from regsnap.operators.incremental import get_high_water_mark
from regsnap.plans.models.fact import (
    FACT_KEY,
    LOAD_TIME_COLUMN,
    Model,
    fact_rows,
    load_months,
)
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import Table
from regsnap.sources.warehouse import MONTH_LABEL
from regsnap.vocabulary import ERASED

_STALE = "stale"
_ORPHANED = "orphaned"
_MISSED = "missed"


def classify_month_staleness(
    fact: Table, raw: DataFrame, model: Model = fact_rows
) -> DataFrame:
    """Return each month's ``stored_rows``, full-refresh ``model_rows`` and ``state``.

    A stored month is ``stale`` if any value differs, ``orphaned`` if it has no raw rows left, and
    ``current`` otherwise. A month that is not stored is ``pending`` if the next incremental run
    will add it, and ``missed`` otherwise.
    """
    expected_df = model(raw).drop(FACT_KEY, LOAD_TIME_COLUMN)

    def summarise_by_month(df: DataFrame, side: str) -> DataFrame:
        by_month = df.withColumn(
            "digest", row_digest(expected_df.schema.fields)
        ).groupBy(MONTH_LABEL)
        return by_month.agg(
            F.count("*").alias(f"{side}_rows"),
            aggregate_fingerprint("digest").alias(side),
        )

    within_high_water_mark = F.col(MONTH_LABEL) <= get_high_water_mark(fact)
    state = (
        F.when(
            F.isnull("stored"),
            F.when(within_high_water_mark, _MISSED).otherwise("pending"),
        )
        .when(F.isnull("model"), _ORPHANED)
        .when(F.col("stored") == F.col("model"), "current")
        .otherwise(_STALE)
    )
    joined_df = summarise_by_month(fact.read(), "stored").join(
        summarise_by_month(expected_df, "model"), MONTH_LABEL, "full"
    )
    return joined_df.select(
        MONTH_LABEL, "stored_rows", "model_rows", state.alias("state")
    ).fillna(0)


def repair_months(fact: Table, raw: DataFrame, model: Model = fact_rows) -> DataFrame:
    """Reload stale, missed and orphaned months so that they match a full refresh.

    Returns:
        The pre-repair :func:`classify_month_staleness` result, with a ``reloaded`` flag per month.
    """
    needs_reload = F.col("state").isin(_STALE, _MISSED, _ORPHANED)
    states_df = checkpoint(
        classify_month_staleness(fact, raw, model).withColumn("reloaded", needs_reload)
    )
    partitions = {
        *fact.rows_per_partition(states_df.filter("reloaded")),
        *fact.unfinished(),
    }
    load_months(fact, raw, partitions, model)
    return states_df


def repair_and_report(
    fact: Table, raw: DataFrame, model: Model = fact_rows
) -> DataFrame:
    """Run :func:`repair_months` and report each month's state and its counts before and after.

    An orphaned month is reported as stale, with no rows left.
    """
    states_df = repair_months(fact, raw, model).replace(_ORPHANED, _STALE, "state")
    after_df = (
        fact.rows()
        .groupBy(MONTH_LABEL)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(F.col("denomination") == ERASED).alias("erased_after"),
            F.count_distinct("siret").alias("sirets_after"),
        )
    )
    before_df = states_df.select(
        MONTH_LABEL, "state", F.col("stored_rows").alias("rows_before")
    )
    return before_df.join(after_df, MONTH_LABEL, "left").fillna(0)
