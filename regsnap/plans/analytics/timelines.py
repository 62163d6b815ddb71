"""The history of each establishment across the monthly snapshots.

Every report first deduplicates the usable raw rows to one per establishment and month. That step
aggregates before shuffling and leaves at most 2,400 rows per establishment, so downstream window
partitions stay small no matter how many duplicates a siret has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.dates import parse_date
from regsnap.functions.keys import month_label, month_index, split_month_index
from regsnap.functions.predicates import null_as_false, is_usable
from regsnap.vocabulary import ACTIVE, CLOSED

STATE_COLUMN = "etat_admin_etab"

_ACTIVITY_COLUMN = "activite_principale_etab"
_TRACKED_COLUMNS = (STATE_COLUMN, _ACTIVITY_COLUMN, "code_commune")


def _format_month_label(month: Column) -> Column:
    return month_label(*split_month_index(month))


def _filter_usable_rows(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(is_usable()).withColumn("month", month_index())


def get_monthly_states(
    raw_df: DataFrame, columns: Sequence[Column | str] = _TRACKED_COLUMNS
) -> DataFrame:
    """Return ``columns`` from the most recently loaded row per ``siret`` and ``month`` index.

    Ties on ``loaded_at`` are broken by the column values, so the result is deterministic.
    """
    latest = F.max(F.struct("loaded_at", *columns)).alias("latest")
    return (
        _filter_usable_rows(raw_df)
        .groupBy("siret", "month")
        .agg(latest)
        .select("siret", "month", "latest.*")
    )


def get_current_state(raw_df: DataFrame) -> DataFrame:
    """Return each establishment as of its latest month, even if an older one is corrected later."""
    establishments_df = (
        _filter_usable_rows(raw_df)
        .groupBy("siret")
        .agg(
            F.collect_set("month").alias("months"),
            F.max(F.struct("month", "loaded_at", *_TRACKED_COLUMNS)).alias("latest"),
        )
    )
    return establishments_df.select(
        "siret",
        _format_month_label(F.array_min("months")).alias("first_month"),
        _format_month_label(F.col("latest.month")).alias("last_month"),
        F.size("months").alias("months_seen"),
        *[f"latest.{name}" for name in (*_TRACKED_COLUMNS, "loaded_at")],
    )


def build_validity_periods(raw_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each establishment's state, activity and commune.

    Only the first month of each period is kept; its end and length come from the next period.
    """
    siret_window = Window.partitionBy("siret").orderBy("month")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    monthly_df = get_monthly_states(raw_df).withColumns(
        {
            "position": F.row_number().over(siret_window),
            "end": F.count("*").over(Window.partitionBy("siret")) + 1,
            "opens": ~F.lag(tracked_values)
            .over(siret_window)
            .eqNullSafe(tracked_values),
        }
    )
    period_length = F.coalesce(F.lead("position").over(siret_window), "end") - F.col(
        "position"
    )
    return monthly_df.filter("opens").select(
        "siret",
        _format_month_label(F.col("month")).alias("valid_from"),
        _format_month_label(F.lead("month").over(siret_window)).alias("valid_until"),
        period_length.cast("int").alias("months_seen"),
        *_TRACKED_COLUMNS,
    )


def _get_comparable_months(raw_df: DataFrame) -> list[int]:
    """Collect the month indexes (under 2,400) with usable rows in that month and the one before."""
    available_months = {
        row.month
        for row in _filter_usable_rows(raw_df).select("month").distinct().collect()
    }
    return sorted(month for month in available_months if month - 1 in available_months)


def changes(raw_df: DataFrame) -> DataFrame:
    """Return establishment change events between consecutive months that were both delivered."""
    siret_window = Window.partitionBy("siret").orderBy("month")
    month = F.col("month")
    in_previous_month = null_as_false(F.lag(month).over(siret_window) == month - 1)

    def has_changed(name: str) -> Column:
        return in_previous_month & ~F.lag(name).over(siret_window).eqNullSafe(
            F.col(name)
        )

    def build_event(
        event_month: Column,
        change_type: Column,
        activity_changed: Column,
        commune_changed: Column,
    ) -> Column:
        return F.struct(
            event_month.alias("month"),
            change_type.alias("change_type"),
            activity_changed.alias("activity_changed"),
            commune_changed.alias("commune_changed"),
        )

    change_type = (
        F.when(~in_previous_month, "appeared")
        .when(
            has_changed(STATE_COLUMN),
            F.when(F.col(STATE_COLUMN) == CLOSED, "closed").otherwise("reopened"),
        )
        .when(has_changed(_ACTIVITY_COLUMN) | has_changed("code_commune"), "modified")
    )
    missing_next_month = ~null_as_false(F.lead(month).over(siret_window) == month + 1)
    candidate_events = F.array(
        build_event(
            month,
            change_type,
            has_changed(_ACTIVITY_COLUMN),
            has_changed("code_commune"),
        ),
        build_event(
            month + 1,
            F.when(missing_next_month, "vanished"),
            F.lit(False),
            F.lit(False),
        ),
    )
    events_df = (
        get_monthly_states(raw_df)
        .select("siret", candidate_events.alias("candidates"))
        .select("siret", F.inline("candidates"))
        .filter(F.isnotnull("change_type") & month.isin(_get_comparable_months(raw_df)))
    )
    return events_df.select(
        "siret",
        *split_month_index(month),
        "change_type",
        "activity_changed",
        "commune_changed",
    )


def compute_cohort_survival(raw_df: DataFrame) -> DataFrame:
    """Compute the share of establishments still active per creation-year cohort and month."""
    monthly_df = (
        _filter_usable_rows(raw_df)
        .groupBy("siret", "annee", "mois")
        .agg(
            (F.max(F.struct("loaded_at", STATE_COLUMN))[STATE_COLUMN] == ACTIVE).alias(
                "active"
            ),
            F.min(F.year(parse_date("date_creation_etab_parsed"))).alias("created"),
        )
    )
    creation_year = F.min("created").over(Window.partitionBy("siret"))
    return (
        monthly_df.withColumn("creation_year", creation_year)
        .groupBy("creation_year", "annee", "mois")
        .agg(
            F.count("*").alias("establishments"),
            F.count_if("active").alias("still_active"),
        )
        .withColumn("active_share", F.col("still_active") / F.col("establishments"))
    )
