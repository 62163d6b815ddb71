"""Operations on ordered rows that avoid moving a whole table or group into a single task.

Rows are range-partitioned into evenly sized slices. Each slice is processed independently, and a
one-row summary per slice supplies the state it needs from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.sources.scratch import checkpoint

# ``monotonically_increasing_id`` stores the position within the partition in its lowest 33 bits.
_POSITION_MASK = 2**33 - 1

_ROWS_PER_PARTITION = 100_000


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that the layout depends only on the data and its keys.

    Seeded training is reproducible only if its input has the same layout on every cluster.
    """
    checkpointed = checkpoint(df)
    num_partitions = checkpointed.count() // _ROWS_PER_PARTITION + 1
    return checkpoint(
        checkpointed.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def _with_partition_positions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows, adding the partition ID (``_slice``) and the ``_position`` in it.

    Range boundaries are sampled, so anything derived from them must be checkpointed before it is
    read twice.
    """
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn(
            "_position", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers. The ordering must have no ties."""
    sliced = checkpoint(_with_partition_positions(df, order_by))
    # There is one slice per shuffle partition.
    sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    slice_offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[_slice]")
    return sliced.withColumn(output_column, slice_offset + F.col("_position")).drop(
        "_slice", "_position"
    )


def _get_slice_runs(
    sliced: DataFrame,
    keys: Sequence[str],
    value_column: str,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate the runs of equal values per key and slice, numbered from 1 as ``_piece``."""
    window = Window.partitionBy(*keys, "_slice").orderBy("_position")
    is_run_start = (F.row_number().over(window) == 1) | ~F.lag(value_column).over(
        window
    ).eqNullSafe(F.col(value_column))
    return (
        sliced.withColumn("_starts", is_run_start)
        .withColumn("_piece", F.count_if("_starts").over(window))
        .groupBy(*keys, "_slice", "_piece", value_column)
        .agg(
            *[
                F.call_function(func, F.col(column)).alias(name)
                for name, (func, column) in aggregations.items()
            ]
        )
    )


def _compute_slice_offsets(
    slice_runs: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the local-to-global run ``_offset`` per key and slice, and the key's ``_last`` run."""
    run = F.struct("_piece", value_column)
    slices = slice_runs.groupBy(*keys, "_slice").agg(
        F.min(run)[value_column].alias("_opens"),
        F.max(run)[value_column].alias("_closes"),
        F.max("_piece").alias("_pieces"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    same_value = F.lag("_closes").over(window).eqNullSafe(F.col("_opens"))
    continues_run = (F.row_number().over(window) > 1) & same_value
    return slices.withColumn(
        "_new", F.col("_pieces") - continues_run.cast("int")
    ).select(
        F.struct(*keys, "_slice").alias("_where"),
        (F.sum("_new").over(window) - F.col("_pieces")).alias("_offset"),
        F.sum("_new").over(Window.partitionBy(*keys)).alias("_last"),
    )


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return one row per key and run of consecutive rows with the same value (gaps and islands).

    Args:
        df: The input rows, which may be arbitrarily skewed by key.
        keys: Columns that identify a sequence; nulls are treated as regular values.
        order_by: Columns that order a sequence without ties.
        value_column: The column that is constant within a run.
        aggregations: Maps each output name to a function (``min``, ``max`` or ``sum``) and its
            input column.

    Returns:
        The keys, the 1-based run number ``stretch_no``, the value, ``is_last`` and the aggregates.
    """
    slice_runs = checkpoint(
        _get_slice_runs(
            _with_partition_positions(df, [*keys, *order_by]),
            keys,
            value_column,
            aggregations,
        )
    )
    keyed_runs = slice_runs.withColumn("_where", F.struct(*keys, "_slice"))
    run_number = F.col("_offset") + F.col("_piece")
    is_last = run_number == F.col("_last")
    return (
        keyed_runs.join(
            _compute_slice_offsets(slice_runs, keys, value_column), "_where"
        )
        .groupBy(
            *keys,
            run_number.alias("stretch_no"),
            value_column,
            is_last.alias("is_last"),
        )
        .agg(
            *[
                F.call_function(func, F.col(name)).alias(name)
                for name, (func, _) in aggregations.items()
            ]
        )
    )
