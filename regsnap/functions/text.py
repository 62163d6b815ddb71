"""Placeholder handling and strict number parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from regsnap.vocabulary import ERASED, WITHHELD


def quoted(name: str) -> str:
    """Quote a column name or a path for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def clean_text_sql(column: str) -> str:
    """Return the SQL expression for :func:`clean_text`, for use in view definitions."""
    return f"CASE WHEN trim({column}) NOT IN ('', '{WITHHELD}') THEN trim({column}) END"


def clean_text(column: str) -> Column:
    """Trim spaces and replace blank or withheld values with null."""
    return F.expr(clean_text_sql(column))


def is_placeholder(column: str) -> Column:
    """Check whether the trimmed value is blank or withheld. Null input returns null."""
    return F.trim(column).isin("", WITHHELD)


def in_clear(column: str) -> Column:
    """Check whether the column holds an unmasked value: not null, blank, withheld or erased."""
    value = F.col(column).cast("string")
    return value.isNotNull() & ~F.trim(value).isin("", WITHHELD, ERASED)


def is_full_match(value: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire value. Unlike ``$``, reject a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def parse_integer(value: Column, integer_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign and space padding; null if invalid or on overflow."""
    return F.when(is_full_match(value, " *[+-]?[0-9]+ *"), value.try_cast(integer_type))
