"""Read from a data directory, where each table is a file or directory named ``<table>.parquet``.

A warehouse can also be used as a data directory, in which case it supplies the tables it manages.
"""

from pyspark.sql import DataFrame, SparkSession

from regsnap import schemas
from regsnap.sources.files import HadoopFileSystem, literal_path
from regsnap.sources.tables import AppendTable
from regsnap.sources.warehouse import RAW_TABLE, Warehouse

DELIVERY_LAYOUTS = ("typed", "text", "renamed")

# Streams process a backlog in micro-batches of this size, so an interruption loses only one batch.
BATCH_BYTES = 2**40

_SCHEMAS = {
    RAW_TABLE: schemas.RAW,
    "raw_removed": schemas.REMOVED_ROWS,
    "file_events": schemas.FILE_EVENTS,
    "privacy_requests": schemas.PRIVACY_REQUESTS,
    "audit_log": schemas.AUDIT_LOG,
    "monitoring_volume": schemas.MONITORING_VOLUME,
    "test_results": schemas.TEST_RESULTS,
    "quality_rules": schemas.QUALITY_RULES,
    "model_columns": schemas.MODEL_COLUMNS,
    "column_lineage": schemas.COLUMN_LINEAGE,
}


def _parquet_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _find_warehouse_table(
    spark: SparkSession, data_dir: str, table: str
) -> AppendTable | None:
    """Return the table if ``data_dir`` is a warehouse that manages it, otherwise None."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.raw.exists():
        return None
    tables_by_name = {
        RAW_TABLE: warehouse.raw,
        "raw_removed": warehouse.removed_rows,
        "audit_log": warehouse.audit_log,
        "monitoring_volume": warehouse.volume_checks,
        "test_results": warehouse.test_history,
    }
    return tables_by_name.get(table)


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the storage path of a table."""
    warehouse_table = _find_warehouse_table(spark, data_dir, table)
    return warehouse_table.path if warehouse_table else _parquet_path(data_dir, table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers."""
    schema = _SCHEMAS[table]
    if warehouse_table := _find_warehouse_table(spark, data_dir, table):
        return warehouse_table.rows().select(schema.names)
    return spark.read.schema(schema).parquet(
        literal_path(_parquet_path(data_dir, table))
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot rows."""
    return read_table(spark, data_dir, RAW_TABLE)


def create_warehouse_with_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Create a warehouse and seed its raw table from the data directory."""
    warehouse = Warehouse(spark, root)
    warehouse.raw.start_with(read_raw(spark, data_dir))
    return warehouse


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return one DataFrame per delivery layout, each read with its original schema."""
    return {
        layout: spark.read.parquet(
            literal_path(_parquet_path(data_dir, f"delivery_{layout}"))
        )
        for layout in DELIVERY_LAYOUTS
    }


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream, limiting micro-batches to ``batch_bytes`` if it is set.

    Warehouse tables cannot be streamed, because a rewritten file would be treated as a new one.
    """
    path = _parquet_path(data_dir, table)
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    pattern = f"{literal_path(str(data_dir))}/{{{table}.parquet}}"
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(_SCHEMAS[table]).options(**options).parquet(pattern)
