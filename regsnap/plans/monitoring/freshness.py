"""Freshness metrics for the monthly snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.predicates import has_plausible_month, null_as_false


def summarise_snapshot_arrivals(raw: DataFrame) -> DataFrame:
    """Return each month's first and last load times and whether a later month arrived before it.

    The unpartitioned window covers at most 2,400 rows, one per plausible month.
    """
    monthly_df = (
        raw.filter(has_plausible_month())
        .groupBy("annee", "mois")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    month_end = F.last_day(F.make_date("annee", "mois", F.lit(1)))
    later_months_window = Window.orderBy(F.desc("annee"), F.desc("mois")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_out_of_order = F.min("first_loaded_at").over(later_months_window) < F.col(
        "first_loaded_at"
    )
    return monthly_df.select(
        "*",
        F.datediff(F.to_date("first_loaded_at"), month_end).alias("days_to_first"),
        F.datediff(F.to_date("last_loaded_at"), month_end).alias("days_to_last"),
        null_as_false(is_out_of_order).alias("overtaken"),
    )
