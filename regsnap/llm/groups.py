"""Skew-tolerant group aggregation and span merging helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    min_size: int = 1,
    **aggregations: tuple[str, Column | str],
) -> DataFrame:
    """Add ``group_size`` and group aggregates to each row, dropping groups below ``min_size``.

    Works like a window aggregation over the key, but uses salting so a hot key is not sent to one
    task. Only the partial aggregates, one per salt, are combined, then joined back on key and salt.

    Args:
        rows: Input DataFrame, which is read twice. Rows with a null key are dropped.
        key: Grouping columns.
        salt_cols: Columns hashed to derive the salt. They should vary within a group.
        min_size: Minimum number of rows for a group to be returned.
        aggregations: Output names mapped to a function (``min``, ``max`` or ``sum``) and a column.
    """
    aggregations = {"group_size": ("sum", F.lit(1)), **aggregations}
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), get_shuffle_partitions(rows))
    )
    partial_aggs = salted.groupBy(*key, "_salt").agg(
        *[
            F.call_function(func, col).alias(name)
            for name, (func, col) in aggregations.items()
        ]
    )
    window = Window.partitionBy(*key)
    totals = partial_aggs.withColumns(
        {
            name: F.call_function(func, name).over(window)
            for name, (func, _) in aggregations.items()
        }
    ).filter(F.col("group_size") >= min_size)
    return salted.join(totals, [*key, "_salt"]).drop("_salt")


def merge_spans(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans into a sorted ``spans`` array per key.

    Each key should identify one document, so that its spans are bounded by the document's length.
    """
    window = Window.partitionBy(*key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("opens").over(window))
        .groupBy(*key, "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths in an array of spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
