"""Daily volume check for a raw table. Values are checked as delivered, without any cleaning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.functions.dates import utc_timestamp_lit
from regsnap.functions.numbers import percent
from regsnap.sources.files import parquet_table_sql
from regsnap.sources.frames import records_to_df
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import AppendTable, IdempotencyKey
from regsnap.sources.warehouse import RAW_TABLE, Warehouse
from regsnap.vocabulary import ACTIVE, CLOSED, RESTRICTED, WITHHELD

# Schedule of the daily check.
CHECK_HOUR = 5
CHECK_ZONE = "Europe/Paris"

RECENT_VIEW = "volume_last_7_days"
RECENT_DAYS = 7

_SUBTOTAL_COLUMNS = ("rows_actifs", "rows_fermes", "rows_statut_p")
_COUNT_COLUMNS = ("total_rows", *_SUBTOTAL_COLUMNS, "rows_without_postcode")


def build_volume_count_aggs() -> list[Column]:
    """Build the count aggregates. They are additive, so days and micro-batches can be combined."""
    conditions = (
        F.lit(True),
        F.col("etat_admin_etab") == ACTIVE,
        F.col("etat_admin_etab") == CLOSED,
        F.col("statut_diffusion") == RESTRICTED,
        F.coalesce("code_postal", F.lit(WITHHELD)) == WITHHELD,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
    ]


def build_volume_metrics() -> list[Column]:
    """Build metrics from :func:`build_volume_count_aggs`. With no rows, all but the total are null."""
    total = F.col("total_rows")
    return [
        total,
        *[F.when(total > 0, F.col(name)).alias(name) for name in _SUBTOTAL_COLUMNS],
        percent(F.col("rows_without_postcode"), total).alias("pct_nd_code_postal"),
    ]


def log_volume(
    log: AppendTable,
    raw: DataFrame,
    check_date: date,
    table_name: str = RAW_TABLE,
    ticket: IdempotencyKey | None = None,
) -> DataFrame:
    """Compute volume metrics, append them to the log and return them. Earlier checks are retained."""
    check_df = raw.agg(*build_volume_count_aggs()).select(
        F.lit(check_date).alias("check_date"),
        F.lit(table_name).alias("table_name"),
        *build_volume_metrics(),
        utc_timestamp_lit().alias("checked_at"),
    )
    return log.rows(log.append(check_df, ticket))


def _date_literal_sql(day: date | None) -> str:
    return f"DATE '{day.isoformat()}'" if day else "current_date()"


def _is_recent_sql(run_date_sql: str) -> str:
    return f"check_date >= date_sub({run_date_sql}, {RECENT_DAYS})"


def _recent_checks_sql(log_path: str, run_date_sql: str) -> str:
    return (
        f"SELECT {', '.join(schemas.MONITORING_VOLUME.names)} FROM {parquet_table_sql(log_path)} "
        f"WHERE {_is_recent_sql(run_date_sql)} ORDER BY check_date DESC"
    )


def get_recent_checks(checks: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return checks from seven days before the run date (default: today) onward, newest first."""
    return checks.filter(_is_recent_sql(_date_literal_sql(run_date))).orderBy(
        F.desc("check_date")
    )


def publish_recent_checks(
    spark: SparkSession,
    log_path: str,
    run_date: date | None = None,
    view_name: str = RECENT_VIEW,
) -> DataFrame:
    """Publish :func:`get_recent_checks` as a temporary view over ``log_path`` and return its rows."""
    query = _recent_checks_sql(log_path, _date_literal_sql(run_date))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {query}")
    return spark.table(view_name)


def set_run_date(warehouse: Warehouse, run_date: date | None = None) -> None:
    """Set the persistent view's reference date. If None, it uses the current date at query time."""
    run_date_df = records_to_df(
        warehouse.spark, [{"run_date": run_date}], schemas.RUN_DATE
    )
    warehouse.run_date.replace(run_date_df)


def set_up_monitoring(warehouse: Warehouse, view_name: str = RECENT_VIEW) -> None:
    """Create the volume log if it is missing and register a persistent view of its recent checks.

    Catalog views cannot take parameters, so the view reads the date stored by :func:`set_run_date`.
    """
    spark = warehouse.spark
    log = warehouse.volume_checks
    log.start_with(records_to_df(spark, [], schemas.MONITORING_VOLUME))
    if not warehouse.run_date.exists():
        set_run_date(warehouse)
    stored_date_sql = (
        f"(SELECT max(run_date) FROM {parquet_table_sql(warehouse.run_date.path)})"
    )
    query = _recent_checks_sql(log.path, f"coalesce({stored_date_sql}, current_date())")
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def run_daily_check(warehouse: Warehouse, run_date: date) -> None:
    """Log the raw table's volume at most once per run date and update the view's reference date."""
    log = warehouse.volume_checks
    idempotency_key = IdempotencyKey("daily_check", run_date.toordinal())
    if not log.has_taken(idempotency_key):
        log_volume(log, warehouse.raw.rows(), run_date, ticket=idempotency_key)
    set_run_date(warehouse, run_date)


def _get_next_check_date(timestamp_column: str) -> Column:
    """Return the date of the first scheduled check at or after a UTC timestamp."""
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(CHECK_ZONE), timestamp_column)
    cutoff_offset = timedelta(hours=CHECK_HOUR, microseconds=1)
    return F.date_add(F.to_date(local_time - F.lit(cutoff_offset)), 1)


def backfill_checks(raw: DataFrame, run_date: date) -> DataFrame:
    """Reconstruct the daily check results from the first load through the run date.

    Each row is counted once, under the first check at or after its load time. Running totals are
    then computed over one row per day.
    """
    increments_df = checkpoint(
        raw.groupBy(_get_next_check_date("loaded_at").alias("check_date")).agg(
            *build_volume_count_aggs(), F.min("loaded_at").alias("first_load")
        )
    )
    date_spine_df = (
        increments_df.agg(F.to_date(F.min("first_load")).alias("first_day"))
        .filter(F.col("first_day") <= run_date)
        .select(F.explode(F.sequence("first_day", F.lit(run_date))).alias("check_date"))
    )
    cumulative_window = Window.orderBy("check_date")
    running_totals = {
        name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
        for name in _COUNT_COLUMNS
    }
    daily_df = date_spine_df.join(increments_df, "check_date", "left").withColumns(
        running_totals
    )
    return daily_df.select("check_date", *build_volume_metrics())
