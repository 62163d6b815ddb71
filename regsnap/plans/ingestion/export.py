"""Export raw rows as monthly snapshot files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import parse_date
from regsnap.schemas import SOURCE_COLUMNS
from regsnap.sources.tables import Table
from regsnap.sources.warehouse import Warehouse

_DATE_COLUMNS = ("date_creation_etab_parsed", "date_creation_ul")

# Spark omits partition columns from data files. Partition by copies of year and month so that each
# file keeps every column it needs to be reloaded on its own.
_PARTITION_COLUMNS = {"year": "annee", "month": "mois"}


def get_snapshot_export_table(warehouse: Warehouse) -> Table:
    """Return the export table. It holds names in plaintext, so erasure requests apply to it."""
    return Table(
        warehouse.spark,
        warehouse.root,
        "snapshots",
        list(_PARTITION_COLUMNS),
        compression="snappy",
    )


def export_snapshots(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the export with Snappy Parquet partitioned by year and month, and read it back."""
    export_df = raw_df.select(
        *[parse_date(c).alias(c) if c in _DATE_COLUMNS else c for c in SOURCE_COLUMNS],
        *[
            F.col(column).alias(partition_column)
            for partition_column, column in _PARTITION_COLUMNS.items()
        ],
    )
    table = get_snapshot_export_table(warehouse)
    table.replace(table.clustered(export_df))
    return table.read().drop(*_PARTITION_COLUMNS)


def summarise_export(export_df: DataFrame) -> DataFrame:
    """Return the row count, non-null date counts and creation date range per exported month."""
    creation_date_column = "date_creation_etab_parsed"
    return export_df.groupBy("annee", "mois").agg(
        F.count("*").alias("row_count"),
        F.count(creation_date_column).alias("etab_dates"),
        F.count("date_creation_ul").alias("ul_dates"),
        F.min(creation_date_column).alias("first_created"),
        F.max(creation_date_column).alias("last_created"),
    )
