"""Month labels, surrogate keys and row digests."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, TimestampType

from regsnap.functions.numbers import to_wide_decimal, floor_div
from regsnap.functions.text import quoted

# Surrogate key separator and null sentinel. Downstream consumers already depend on this format.
_KEY_SEPARATOR = "-"
_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Digests are summed in seven-byte parts, each of which fits in a non-negative long.
_PART_BYTES, _PARTS = 7, 4


def month_label(year: Column | str = "annee", month: Column | str = "mois") -> Column:
    """Format an unpadded year and a two-digit month as a label such as ``2026-07``."""
    year, month = (
        F.col(part) if isinstance(part, str) else part for part in (year, month)
    )
    return F.concat(
        year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )


def in_months(labels: Collection[str]) -> Column:
    """Check whether a raw row's month label is in ``labels``.

    Year and month are also filtered separately to enable Parquet predicate pushdown.
    """
    parts = [label.rpartition("-") for label in labels]
    years = {int(year) for year, _, _ in parts}
    months = {int(month) for _, _, month in parts}
    return (
        F.col("annee").isin(years)
        & F.col("mois").isin(months)
        & month_label().isin(set(labels))
    )


def is_future(run_date: date) -> Column:
    """Check whether a raw row's month label sorts after the run date's month.

    The comparison is lexicographic, so year 999 counts as future, as does 2206.
    """
    return month_label() > f"{run_date:%Y-%m}"


def month_index(year: str = "annee", month: str = "mois") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.col(year).cast("long") * 12 + F.col(month) - 1


def split_month_index(index: Column) -> tuple[Column, Column]:
    """Split a :func:`month_index` into ``annee`` and ``mois`` columns."""
    return (
        floor_div(index, 12).cast("int").alias("annee"),
        (F.pmod(index, F.lit(12)) + 1).cast("int").alias("mois"),
    )


def surrogate_key(*columns: Column) -> Column:
    """Build a deterministic MD5 surrogate key that distinguishes null from the empty string."""
    strings = [
        F.coalesce(column.cast("string"), F.lit(_KEY_NULL)) for column in columns
    ]
    return F.md5(F.concat_ws(_KEY_SEPARATOR, *strings))


def _to_string_sql(field: StructField) -> str:
    """Return SQL that serialises distinct values to distinct strings in any session time zone."""
    name = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        return f"string(unix_micros({name}))"
    return (
        f"string({name})"
        if isinstance(field.dataType, AtomicType)
        else f"to_json({name})"
    )


def row_digest(fields: Sequence[StructField]) -> Column:
    """Compute a SHA-256 digest that can be shuffled in place of the row's values.

    The values are prefixed with a list of their lengths, so the encoding is unambiguous and a
    sender cannot craft colliding rows.
    """
    string_exprs = [_to_string_sql(field) for field in fields]
    lengths = ", ".join(f"string(octet_length({expr}))" for expr in string_exprs)
    parts = ", ".join([f"array_join(array({lengths}), ',', '-')", "':'", *string_exprs])
    return F.expr(f"unhex(sha2(concat_ws('', {parts}), 256))")


def aggregate_fingerprint(digest: str) -> Column:
    """Aggregate row digests into an order-independent fingerprint that accounts for duplicates."""
    parts = [
        F.substring(digest, 1 + i * _PART_BYTES, _PART_BYTES) for i in range(_PARTS)
    ]
    return F.array(
        *[
            F.sum(to_wide_decimal(F.conv(F.hex(part), 16, 10).cast("long")))
            for part in parts
        ]
    )
