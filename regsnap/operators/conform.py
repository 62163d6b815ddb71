"""Helpers for conforming a DataFrame to a target schema by column name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from regsnap.functions.predicates import count_true
from regsnap.functions.text import quoted, parse_integer

_DIAGNOSTIC_COLUMNS = ("bad_column", "bad_value", "bad_columns", "delivered_values")


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Return the schema's fields keyed by lowercase name."""
    return {field.name.lower(): field for field in schema}


def _safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to the target type, returning null if the cast would change its meaning."""
    if not isinstance(target_type, IntegralType) or isinstance(
        source_type, IntegralType
    ):
        return value.try_cast(target_type)
    if isinstance(source_type, FractionalType):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    return parse_integer(value.cast("string"), target_type)


def conform_to_schema(
    df: DataFrame, target_schema: StructType, passthrough: Sequence[Column | str] = ()
) -> DataFrame:
    """Select and cast the target schema's columns, matching by name regardless of case and order.

    Missing columns become null, extra columns are dropped and no string is treated as a null
    marker. Also adds the diagnostic columns that :func:`accepted` and :func:`get_rejected_rows` use
    to split the result: the first column that failed to cast, its value, the number of failed
    columns, and all source values as JSON. Spark computes these only when they are read.
    """
    source_fields = fields_by_name(df.schema)
    columns, cast_failures = [], {}
    for field in target_schema:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif (source_field.name, source_field.dataType) == (field.name, field.dataType):
            columns.append(quoted(field.name))
        else:
            value = F.col(quoted(source_field.name))
            converted = _safe_cast(value, source_field.dataType, field.dataType)
            columns.append(converted.alias(field.name))
            if field.dataType not in (source_field.dataType, StringType()):
                cast_failures[field.name] = (
                    value.isNotNull() & converted.isNull(),
                    value.cast("string"),
                )

    null_string = F.lit(None).cast("string")
    diagnostics = (
        F.coalesce(
            *[F.when(failed, name) for name, (failed, _) in cast_failures.items()],
            null_string
        ),
        F.coalesce(
            *[F.when(failed, text) for failed, text in cast_failures.values()],
            null_string
        ),
        count_true(failed for failed, _ in cast_failures.values()),
        F.to_json(F.struct(*map(quoted, df.columns)), {"ignoreNullFields": "false"}),
    )
    diagnostic_columns = [
        column.alias(name)
        for column, name in zip(diagnostics, _DIAGNOSTIC_COLUMNS, strict=True)
    ]
    return df.select(*passthrough, *columns, *diagnostic_columns)


def is_rejected() -> Column:
    """Return a predicate matching conformed rows with at least one cast failure."""
    return F.col("bad_columns") > 0


def accepted(conformed: DataFrame) -> DataFrame:
    """Return the rows with no cast failures, dropping the diagnostic columns."""
    return conformed.filter(~is_rejected()).drop(*_DIAGNOSTIC_COLUMNS)


def get_rejected_rows(conformed: DataFrame) -> DataFrame:
    """Return the rows with cast failures, keeping the diagnostic columns."""
    return conformed.filter(is_rejected())
