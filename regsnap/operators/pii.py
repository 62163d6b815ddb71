"""PII tags stored in column metadata, and helpers to drop or mask tagged columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

_PII_COMMENT_PREFIX = "personal data"


def build_pii_comment(category: str | None) -> str:
    """Return the PII tag as a column comment, which is the form that SQL views preserve."""
    return f"{_PII_COMMENT_PREFIX}: {category}" if category else _PII_COMMENT_PREFIX


def build_pii_metadata(category: str | None) -> dict[str, str | bool]:
    """Return the PII tag as column metadata."""
    metadata = {"pii": True, "comment": build_pii_comment(category)}
    return metadata | {"rgpd_category": category} if category else metadata


def tag_pii_columns(df: DataFrame, categories: Mapping[str, str | None]) -> DataFrame:
    """Tag each of the given columns with its PII category."""
    return df.select(
        [
            (
                F.col(name).alias(name, metadata=build_pii_metadata(categories[name]))
                if name in categories
                else name
            )
            for name in df.columns
        ]
    )


def _is_pii(field: StructField) -> bool:
    metadata = field.metadata
    return metadata.get("pii") is True or metadata.get("comment", "").startswith(
        _PII_COMMENT_PREFIX
    )


def get_pii_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns tagged as PII."""
    return [field.name for field in df.schema if _is_pii(field)]


def drop_pii_columns(df: DataFrame) -> DataFrame:
    """Drop the columns tagged as PII."""
    return df.drop(*get_pii_columns(df))


def _mask_column(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    masked = F.sha2(field.name, 256) if is_string else F.lit(None).cast(field.dataType)
    return masked.alias(field.name, metadata=field.metadata)


def mask_pii_columns(df: DataFrame) -> DataFrame:
    """Hash PII string columns with SHA-256 and set other PII columns to null.

    The hash is unsalted so that joins and distinct counts still work. Short values can be
    brute-forced from it, so masked columns keep their PII tags.
    """
    return df.select([_mask_column(f) if _is_pii(f) else f.name for f in df.schema])
