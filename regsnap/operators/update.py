"""Row-level updates and deletes that rewrite only the affected partitions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.predicates import null_as_false
from regsnap.operators.lookup import Lookup
from regsnap.sources.tables import Table


def assign_where(
    df: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set columns where the condition holds for the old values, preserving column metadata."""
    schema = df.schema
    return df.select(
        [
            (
                F.when(condition, values[name])
                .otherwise(F.col(name))
                .alias(name, metadata=schema[name].metadata)
                if name in values
                else name
            )
            for name in schema.names
        ]
    )


def update_where(
    table: Table,
    condition: Column,
    values: Mapping[str, Any],
    among: Lookup | None = None,
    partition_counts: Mapping[str, int] | None = None,
) -> int:
    """Update the rows that match the condition and return the number of rows updated.

    Args:
        table: The table to update.
        condition: The predicate that selects the rows to update.
        values: The new values, or expressions over the old ones, by column name.
        among: If given, only rows with one of these keys are updated.
        partition_counts: The number of matching rows per partition, if already computed.
    """
    table.recover()
    existing = table.read()
    among = among and among.facing(existing)
    if partition_counts is None:
        candidates = existing.filter(condition)
        partition_counts = table.rows_per_partition(
            among.keep(candidates) if among else candidates
        )
    if not partition_counts:
        return 0
    df = existing.filter(table.lies_in(partition_counts))
    if among:
        df = among.regrouped(among.flag(df, "_listed"), *table.partition_by)
        condition &= F.col("_listed")
    table.rewrite_partitions(
        assign_where(df, condition, values).drop("_listed"), partition_counts
    )
    return sum(partition_counts.values())


def delete_where(table: Table, condition: Column) -> int:
    """Delete the rows that match the condition and return the number of rows deleted."""
    table.recover()
    if partition_counts := table.rows_per_partition(table.read().filter(condition)):
        table.rewrite_partitions(
            table.read(partition_counts).filter(~null_as_false(condition)),
            partition_counts,
        )
    return sum(partition_counts.values())


def delete_keys(table: Table, keys: Lookup) -> int:
    """Delete the rows that match one of the keys and return the number of rows deleted."""
    table.recover()
    keys = keys.facing(table.read())
    if partition_counts := table.rows_per_partition(keys.keep(table.read())):
        remaining = keys.regrouped(
            keys.exclude(table.read(partition_counts)), *table.partition_by
        )
        table.rewrite_partitions(remaining, partition_counts)
    return sum(partition_counts.values())
