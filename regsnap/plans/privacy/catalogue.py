"""Mask and inventory the raw table's PII, based on the tags in the column catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.text import in_clear
from regsnap.operators.pii import mask_pii_columns, tag_pii_columns
from regsnap.operators.reshape import aggregate_column_metrics, unpivot_columns
from regsnap.schemas import SOURCE_COLUMNS
from regsnap.sources.warehouse import RAW_TABLE

_COUNT_COLUMNS = ("clear_rows", "clear_values", "legal_units")


def _filter_pii_entries(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter((F.col("model_name") == RAW_TABLE) & F.col("pii"))


def get_pii_source_columns(catalogue: DataFrame) -> dict[str, str | None]:
    """Map each PII source column to its category, collecting at most one row per source column."""
    column_name = F.lower("column_name")
    pii_entries_df = _filter_pii_entries(catalogue).filter(
        column_name.isin(*SOURCE_COLUMNS)
    )
    return dict(
        sorted(
            pii_entries_df.groupBy(column_name).agg(F.min("rgpd_category")).collect()
        )
    )


def mask_raw_rows(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the source columns of every raw row, with PII columns masked and tagged."""
    tagged_df = tag_pii_columns(
        raw.select(*SOURCE_COLUMNS), get_pii_source_columns(catalogue)
    )
    return mask_pii_columns(tagged_df)


def _count_cleartext_values(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Count the rows, distinct values and legal units exposed in cleartext per ``column_name``."""
    cleartext_df = unpivot_columns(raw, {name: F.col(name) for name in columns}).filter(
        in_clear("value")
    )
    value_counts_df = cleartext_df.groupBy("column_name").agg(
        F.count("*").alias("clear_rows"),
        F.count_distinct("value").alias("clear_values"),
    )
    # Aggregate to one row per legal unit so that all columns are counted in a single pass.
    by_unit = raw.dropna(subset="siren").groupBy(F.col("siren").alias("unit"))
    by_unit = by_unit.agg(*[F.bool_or(in_clear(name)).alias(name) for name in columns])
    unit_counts_df = aggregate_column_metrics(
        by_unit, columns, lambda name: {"legal_units": F.count_if(name)}
    )
    return unit_counts_df.join(value_counts_df, "column_name", "left").fillna(0)


def build_pii_inventory(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """List the raw table's catalogued PII columns with their cleartext counts.

    The counts are null for entries that do not match a source column.
    """
    pii_entries_df = _filter_pii_entries(catalogue).select(
        "column_id", "column_name", "rgpd_category"
    )
    pii_columns = list(get_pii_source_columns(catalogue))
    if not pii_columns:
        return pii_entries_df.withColumns(
            dict.fromkeys(_COUNT_COLUMNS, F.lit(None).cast("long"))
        )
    counts_df = _count_cleartext_values(raw, pii_columns).withColumnRenamed(
        "column_name", "source_column"
    )
    join_condition = F.lower("column_name") == F.col("source_column")
    return pii_entries_df.join(counts_df, join_condition, "left").select(
        *pii_entries_df.columns, *_COUNT_COLUMNS
    )
