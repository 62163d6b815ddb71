"""Load each delivered file into the raw table exactly once and quarantine rejected rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from regsnap import schemas
from regsnap.functions.dates import utc_timestamp_lit
from regsnap.functions.text import quoted
from regsnap.operators.conform import (
    accepted,
    conform_to_schema,
    fields_by_name,
    get_rejected_rows,
)
from regsnap.operators.lookup import Lookup
from regsnap.operators.reshape import aggregate_column_metrics, union_all
from regsnap.plans.privacy.erasure import redact_erased_units, get_erased_units
from regsnap.sources.tables import AppendTable, IdempotencyKey
from regsnap.sources.warehouse import Warehouse, month_folder

_ROW_ID_COLUMNS = ("file_id", "row_no")


def conform_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Conform deliveries to the source schema and union them, with ``delivery`` and ids first."""
    return union_all(
        conform_to_schema(
            df, schemas.SOURCE, [F.lit(name).alias("delivery"), *_ROW_ID_COLUMNS]
        )
        for name, df in deliveries.items()
    )


def get_loaded_file_ids(table: AppendTable, incoming_df: DataFrame) -> DataFrame:
    """Return the table's distinct file ids within the id range of ``incoming_df``.

    File ids increase in arrival order, so Parquet min/max statistics skip nearly all earlier loads.
    """
    min_id, max_id = incoming_df.agg(F.min("file_id"), F.max("file_id")).first()
    in_range_df = table.rows().filter(F.col("file_id").between(min_id, max_id))
    return in_range_df.select("file_id").distinct()


def filter_new_files(table: AppendTable, df: DataFrame) -> DataFrame:
    """Return the rows from files not yet loaded into the table."""
    return (
        Lookup(get_loaded_file_ids(table, df), "file_id").exclude(df)
        if table.exists()
        else df
    )


def append_new_files(table: AppendTable, df: DataFrame) -> None:
    """Append the rows from files not yet loaded into the table, if there are any."""
    new_df = filter_new_files(table, df)
    if not new_df.isEmpty():
        table.append(new_df)


def store_deliveries(
    warehouse: Warehouse,
    conformed_df: DataFrame,
    loaded_at: datetime | None = None,
    ticket: IdempotencyKey | None = None,
    months: int | None = None,
) -> DataFrame:
    """Append the accepted rows of new files to the raw table, and return those rows.

    Rows of erased units are redacted first, and rejected rows go to the quarantine table. Each
    append is atomic, and the raw table is written last. ``months`` is the number of month
    partitions that the accepted rows span, if the caller has already counted them.
    """
    redacted_df = redact_erased_units(conformed_df, get_erased_units(warehouse))
    append_new_files(warehouse.rejected_rows, get_rejected_rows(redacted_df))
    accepted_df = accepted(redacted_df)
    if months is None:
        months = len(accepted(conformed_df).select(month_folder()).distinct().collect())
    if months:
        timestamped_df = accepted_df.withColumn(
            "loaded_at", utc_timestamp_lit(loaded_at)
        )
        warehouse.raw.append(warehouse.raw.strays_apart(timestamped_df, months), ticket)
    return accepted_df


def load_deliveries(
    warehouse: Warehouse, conformed_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Idempotently load the files not yet in the raw table using :func:`store_deliveries`."""
    return store_deliveries(
        warehouse, filter_new_files(warehouse.raw, conformed_df), loaded_at
    )


def _classify_column_match(
    source_field: StructField | None, target_field: StructField | None
) -> str:
    if source_field is None:
        return "missing"
    if target_field is None:
        return "extra"
    return "same" if source_field.dataType == target_field.dataType else "converted"


def build_column_match_report(
    delivery_df: DataFrame, target_schema: StructType = schemas.SOURCE
) -> DataFrame:
    """Report the schema match outcome and non-null row count per file and column.

    Matching by name silently nulls a column that was renamed upstream. This report shows it as a
    ``missing`` column alongside a well-populated ``extra`` one.
    """
    source_fields = fields_by_name(delivery_df.drop(*_ROW_ID_COLUMNS).schema)
    target_fields = fields_by_name(target_schema)

    def build_metrics(name: str) -> dict:
        non_null_count = (
            F.count(quoted(source_fields[name].name))
            if name in source_fields
            else F.lit(0).cast("long")
        )
        return {
            "outcome": F.lit(
                _classify_column_match(source_fields.get(name), target_fields.get(name))
            ),
            "file_rows": F.count("*"),
            "filled_rows": non_null_count,
        }

    return aggregate_column_metrics(
        delivery_df, target_fields | source_fields, build_metrics, by=["file_id"]
    )
