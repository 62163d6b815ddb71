"""Incremental loading and schema evolution for tables partitioned by one string column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regsnap.sources.tables import SHARD, Table


def label_of(partition: str) -> str:
    """Return the value from a ``column=value`` partition name."""
    return partition.partition("=")[2]


def get_known_partitions(table: Table) -> set[str]:
    """Return the existing partitions and those left unfinished by an interrupted run."""
    return {*table.partitions(), *table.unfinished()}


def get_high_water_mark(table: Table) -> str | None:
    """Return the highest known partition value as a string, or None. Opens no data files."""
    return max(map(label_of, get_known_partitions(table)), default=None)


def get_pending_partitions(
    table: Table, source_df: DataFrame, *, fill_empty: bool = True
) -> list[str]:
    """Return the source partitions that are above the high-water mark or were left unfinished.

    An empty table has no high-water mark; ``fill_empty`` selects either all partitions or none.
    """
    high_water_mark = get_high_water_mark(table)
    is_newer = (
        F.lit(fill_empty)
        if high_water_mark is None
        else F.col(table.partition_by[0]) > high_water_mark
    )
    pending = source_df.filter(is_newer | table.lies_in(table.unfinished()))
    return sorted(table.rows_per_partition(pending))


def sync_columns(table: Table, target_schema: StructType) -> None:
    """Evolve the table to match the target schema. New columns are null for existing rows.

    Adding columns rewrites no files. Dropping a column or changing its type rewrites the table, so
    the old values are physically removed and cannot reappear if the column name is reused later.
    """
    table.recover()
    if SHARD in table.partition_by and SHARD not in target_schema.names:
        target_schema = StructType([*target_schema, table.schema()[SHARD]])
    current_types = {field.name: field.dataType for field in table.schema()}
    if new_fields := [
        field for field in target_schema.toNullable() if field.name not in current_types
    ]:
        table.add_columns(new_fields)
    if (
        not current_types.items()
        <= {field.name: field.dataType for field in target_schema}.items()
    ):
        columns = [
            F.col(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in target_schema
        ]
        table.rewrite_partitions(table.read().select(columns), table.partitions())
