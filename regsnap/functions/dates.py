"""Date and timestamp helpers. Timestamps are in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from regsnap.functions.numbers import floor_div

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = date(1970, 1, 1)

# Epoch values outside this range are assumed to use the wrong unit and are treated as invalid.
_MIN_EPOCH_DATE = date(1900, 1, 1)
_MAX_EPOCH_DATE = date(2100, 12, 31)


def parse_date_sql(column: str) -> str:
    """Return the SQL expression for :func:`parse_date`, for use in view definitions."""
    string_expr = f"CAST({column} AS STRING)"
    return (
        f"CASE WHEN octet_length({string_expr}) = 10 AND {string_expr} RLIKE '{DATE_PATTERN}' "
        f"AND {string_expr} >= '0001' THEN try_cast({column} AS DATE) END"
    )


def parse_date(column: str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null otherwise. Date columns pass through.

    A plain cast would also accept ``2021``, ``2021-02``, padded strings and the year 0000.
    """
    return F.expr(parse_date_sql(column))


def epoch_micros_to_date(column: str) -> Column:
    """Convert epoch microseconds to a UTC date, or null outside the years 1900 to 2100."""
    start_micros = (_MIN_EPOCH_DATE - _EPOCH).days * _MICROS_PER_DAY
    end_micros = ((_MAX_EPOCH_DATE - _EPOCH).days + 1) * _MICROS_PER_DAY
    micros = F.col(column)
    utc_date = F.date_from_unix_date(floor_div(micros, _MICROS_PER_DAY).cast("int"))
    return F.when((micros >= start_micros) & (micros < end_micros), utc_date)


def calendar_years_between(start_date: Column, as_of_date: date) -> Column:
    """Return the difference in calendar years, so 31 December to 1 January counts as one."""
    return F.lit(as_of_date.year) - F.year(start_date)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact signed difference ``end - start`` in microseconds."""
    return ((end - start).cast("decimal(20, 6)") * 1_000_000).cast("long")


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp_lit(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, defaulting to the current time."""
    timestamp = timestamp or utc_now()
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")
