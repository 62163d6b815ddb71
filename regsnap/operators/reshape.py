"""Helpers to compute metrics for many columns in one scan, with one result row per column."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, preserving order."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_column_metrics(
    df: DataFrame,
    columns: Iterable[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name``, with the aggregates from ``build_metrics``.

    Aggregating before reshaping avoids exploding the input rows.
    """
    metric_structs = [
        F.struct(F.lit(name).alias("column_name"), *alias_columns(build_metrics(name)))
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*metric_structs).alias("_all"))
        .select(*by, F.inline("_all"))
    )


def unpivot_columns(
    df: DataFrame, values: Mapping[str, Column], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``column_name``, with ``value`` cast to string."""
    stringified = df.select(
        *carry, *[value.cast("string").alias(n) for n, value in values.items()]
    )
    return stringified.unpivot(list(carry), list(values), "column_name", "value")


def pad_column_names(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a row of nulls per ``column_name``, so that reports list it even for empty input."""
    names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns)))
    )
    return df.unionByName(names.toDF("column_name"), allowMissingColumns=True)
