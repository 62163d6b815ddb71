"""The establishment fact table: every staging row with a month label and a stable surrogate key.

The table is partitioned by month label and shard. The key includes the label, so it never moves
between months and each maintenance operation only touches the affected month partitions.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.functions.dates import utc_timestamp_lit
from regsnap.functions.keys import in_months, month_label, surrogate_key
from regsnap.functions.predicates import null_as_false, is_valid
from regsnap.operators.incremental import (
    get_pending_partitions,
    get_known_partitions,
    label_of,
    sync_columns,
)
from regsnap.operators.lookup import Lookup
from regsnap.operators.merge import MergeRules, merge
from regsnap.plans.models.staging import build_staging
from regsnap.sources.frames import records_to_df
from regsnap.sources.tables import AppendTable, Table
from regsnap.sources.warehouse import MONTH_LABEL, Warehouse
from regsnap.vocabulary import ACTIVE, PUBLIC

# Transforms raw rows into fact rows. Models used in a merge must accept the ``fact_rows`` options.
Model = Callable[..., DataFrame]

FACT_KEY = "etablissement_sk"
LOAD_TIME_COLUMN = "dbt_loaded_at"

# Fact tables that receive corrections also store provenance to identify the latest row per key.
PROVENANCE_COLUMNS = ("file_id", "loaded_at")
CORRECTION_MERGE_RULES = MergeRules(
    keys=(FACT_KEY,),
    recency=("loaded_at", "file_id", "siret", "etat_etablissement", "code_naf_etab"),
    stamps=(LOAD_TIME_COLUMN,),
)


def build_establishment_key() -> Column:
    """Build the surrogate key from ``siren``, ``nic`` and the month label."""
    return surrogate_key(F.col("siren"), F.col("nic"), F.col(MONTH_LABEL)).alias(
        FACT_KEY
    )


def is_loaded_before(cutoff: datetime) -> Column:
    """Check whether a raw row was loaded before ``cutoff``. Naive datetimes are treated as UTC."""
    return F.col("loaded_at") < utc_timestamp_lit(cutoff)


def fact_rows(
    raw: DataFrame,
    *,
    load_time: datetime | None = None,
    carry: Sequence[str] = (),
    diffusible_only: bool = False,
) -> DataFrame:
    """Build one fact row per valid raw row, including closed, restricted and duplicate rows.

    Args:
        raw: Rows of the raw table.
        load_time: Timezone-aware load timestamp. Defaults to the current time.
        carry: Raw columns to pass through unchanged.
        diffusible_only: Whether to exclude rows that may not be published.
    """
    staging_df = build_staging(raw, carry=carry)
    if diffusible_only:
        staging_df = staging_df.filter(F.col("statut_diffusion") == PUBLIC)
    load_timestamp = (
        F.lit(load_time.astimezone(UTC)) if load_time else F.current_timestamp()
    )
    return staging_df.withColumn(
        MONTH_LABEL, month_label("annee_snapshot", "mois_snapshot")
    ).select(
        build_establishment_key(),
        MONTH_LABEL,
        (F.col("etat_etablissement") == ACTIVE).alias("est_actif"),
        *staging_df.columns,
        load_timestamp.alias(LOAD_TIME_COLUMN),
    )


def create_empty_fact_df(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the output schema of :func:`fact_rows`."""
    return fact_rows(records_to_df(spark, [], schemas.RAW))


def get_daily_fact_table(warehouse: Warehouse) -> AppendTable:
    """Return the fact table that receives daily streaming appends."""
    schema = create_empty_fact_df(warehouse.spark).schema.toNullable()
    return warehouse.log("daily_fact", schema, MONTH_LABEL)


def load_months(
    fact_table: Table,
    raw: DataFrame,
    partitions: Collection[str],
    model: Model = fact_rows,
) -> None:
    """Sync the fact table's schema with the model and fully load the given partitions from raw."""
    fact_df = model(
        raw.filter(in_months([label_of(partition) for partition in partitions]))
    )
    sync_columns(fact_table, fact_df.schema)
    if partitions:
        fact_table.load_partitions(fact_df, partitions)


def count_months(fact_table: Table, raw: DataFrame) -> int:
    """Count the month partitions that the raw rows would populate in the fact table."""
    return len(fact_table.rows_per_partition(_add_month_and_load_date(raw)))


def build_fact(
    fact_table: Table,
    raw: DataFrame,
    model: Model = fact_rows,
    *,
    full_refresh: bool = False,
    fill_empty: bool = True,
    months: int | None = None,
) -> None:
    """Build the fact table from all raw rows, or incrementally load months after its latest one.

    Late-arriving rows for existing or earlier months are ignored, and reruns are idempotent. The
    table schema evolves when columns are added to or removed from the model.

    Args:
        fact_table: Target table.
        raw: All rows of the raw table.
        model: Transforms raw rows into fact rows, labelling each with its own month.
        full_refresh: Whether to overwrite the table regardless of its contents.
        fill_empty: Whether to load all rows or none into an empty table, which has no latest month.
        months: Upper bound on the number of months, if known. Avoids a count during a full build.
    """
    if full_refresh or not fact_table.exists():
        fact_table.replace(fact_table.strays_apart(model(raw), months))
    else:
        load_months(
            fact_table,
            raw,
            get_pending_partitions(
                fact_table, _add_month_and_load_date(raw), fill_empty=fill_empty
            ),
            model,
        )


def reload_late_months(
    fact_table: Table, raw: DataFrame, since: datetime, model: Model = fact_rows
) -> list[str]:
    """Reload existing months that received rows at or after ``since`` and return their labels."""
    new_row_counts = fact_table.rows_per_partition(
        _add_month_and_load_date(raw.filter(~is_loaded_before(since)))
    )
    stale_partitions = sorted(set(new_row_counts) & get_known_partitions(fact_table))
    load_months(fact_table, raw, stale_partitions, model)
    return [label_of(partition) for partition in stale_partitions]


def merge_corrections(
    fact_table: Table,
    raw: DataFrame,
    model: Model = fact_rows,
    *,
    only_newer: bool = False,
) -> DataFrame:
    """Upsert raw rows of any month into a fact table with unique keys; return each key's action.

    With ``only_newer``, an existing row is only replaced by a row that was loaded later.
    """
    updates_df = model(raw, carry=PROVENANCE_COLUMNS)
    return merge(
        fact_table, updates_df, replace(CORRECTION_MERGE_RULES, only_newer=only_newer)
    )


def _add_month_and_load_date(raw: DataFrame) -> DataFrame:
    """Filter to valid raw rows and add the month label and ``load_date`` columns."""
    return raw.filter(is_valid()).withColumns(
        {MONTH_LABEL: month_label(), "load_date": F.to_date("loaded_at")}
    )


def count_daily_arrivals(raw: DataFrame) -> DataFrame:
    """Return the ``row_count`` of valid rows per month label and ``load_date``."""
    return (
        _add_month_and_load_date(raw)
        .groupBy(MONTH_LABEL, "load_date")
        .agg(F.count("*").alias("row_count"))
    )


def mark_late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Flag the daily arrivals that a nightly incremental run would skip.

    ``high_water`` is the maximum month label loaded on earlier days. An arrival is ``late`` if its
    label is at or below that high-water mark. The window is unpartitioned, but runs over one row
    per day and month rather than the raw rows.
    """
    prior_days_window = Window.orderBy(F.unix_date("load_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    high_water_df = arrivals.withColumn(
        "high_water", F.max(MONTH_LABEL).over(prior_days_window)
    )
    return high_water_df.withColumn(
        "late", null_as_false(F.col(MONTH_LABEL) <= F.col("high_water"))
    )


def find_late_rows(raw: DataFrame) -> DataFrame:
    """Return the valid late-arriving raw rows that nightly incremental runs never load.

    ``month_in_fact`` is true if the month is partially loaded and false if it is missing entirely.
    """
    month_in_fact = F.bool_or(~F.col("late")).over(Window.partitionBy(MONTH_LABEL))
    late_arrivals = (
        mark_late_arrivals(count_daily_arrivals(raw))
        .withColumn("month_in_fact", month_in_fact)
        .filter("late")
        .select(MONTH_LABEL, "load_date", "high_water", "month_in_fact")
    )
    return (
        Lookup(late_arrivals, MONTH_LABEL, "load_date")
        .join(_add_month_and_load_date(raw))
        .drop("load_date")
    )
