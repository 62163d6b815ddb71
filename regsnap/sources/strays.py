"""Isolate small output partitions from the tasks that write the large ones.

A task that reaches the concurrent file writer limit sorts all its remaining rows, uncompressed,
and spills them. The monthly partitions created by a few mistyped years are enough to trigger this.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.session import max_partitions_per_task


def _find_overflow_partitions(labelled_df: DataFrame, max_partitions: int) -> list[str]:
    """Return the partitions that fall outside the ``max_partitions`` largest of any task."""
    counts_df = labelled_df.groupBy(
        F.spark_partition_id().alias("task"), "_partition"
    ).count()
    sizes_df = counts_df.withColumn(
        "size", F.sum("count").over(Window.partitionBy("_partition"))
    )
    rank_window = Window.partitionBy("task").orderBy(F.desc("size"), "_partition")
    ranked_df = sizes_df.withColumn("rank", F.row_number().over(rank_window))
    overflow_df = ranked_df.filter(F.col("rank") > max_partitions).select("_partition")
    return [name for (name,) in overflow_df.distinct().collect()]


def isolate_overflow_partitions(
    df: DataFrame, partition_col: Column, num_partitions: int
) -> DataFrame:
    """Move the rows of partitions that would trigger a sort on write into separate tasks.

    Only those rows are shuffled, and the rebalance hint bounds the size of the resulting tasks.

    Args:
        df: The DataFrame to write.
        partition_col: A non-null expression for each row's output partition name.
        num_partitions: An upper bound on the number of output partitions in ``df``.
    """
    max_partitions = max_partitions_per_task(df.sparkSession)
    labelled_df = df.withColumn("_partition", partition_col)
    if not 0 < max_partitions < num_partitions or not (
        overflow := _find_overflow_partitions(labelled_df, max_partitions)
    ):
        return df
    is_overflow = F.col("_partition").isin(overflow)
    overflow_df = labelled_df.filter(is_overflow).hint("rebalance", "_partition")
    return labelled_df.filter(~is_overflow).unionByName(overflow_df).drop("_partition")
