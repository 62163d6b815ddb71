"""Predicates that classify raw rows as valid, usable, active or empty."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from regsnap.vocabulary import (
    ACTIVE,
    CLOSED,
    FIRST_YEAR,
    LAST_YEAR,
    PUBLIC,
    SIRET_LENGTH,
    UNKNOWN_YEAR,
)

# Validation rules for raw rows, written as SQL because the staging view definition uses them.
VALIDITY_CHECKS = {
    "siret": f"length(siret) = {SIRET_LENGTH}",
    "year": f"annee <> {UNKNOWN_YEAR}",
    "month": "mois >= 1 AND mois <= 12",
}
IS_VALID_SQL = " AND ".join(VALIDITY_CHECKS.values())

# These columns are all null when a file is loaded with mismatched column names.
BUSINESS_COLUMNS = (
    "etat_admin_etab",
    "commune",
    "code_postal",
    "etablissement_siege",
    "statut_diffusion",
)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. Conditions must not be null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def is_valid() -> Column:
    """Check the staging validation rules: a full-length SIRET, a known year and a valid month."""
    return F.expr(IS_VALID_SQL)


def has_plausible_month() -> Column:
    """Check whether the row falls in one of the 2,400 months from 1901 to 2100."""
    return F.col("annee").between(FIRST_YEAR, LAST_YEAR) & F.col("mois").between(1, 12)


def is_usable() -> Column:
    """Check whether the row is usable in a history: valid, plausibly dated, active or closed."""
    return (
        is_valid()
        & has_plausible_month()
        & F.col("etat_admin_etab").isin(ACTIVE, CLOSED)
    )


def is_active_and_public(state: Column, cleaned_diffusion: Column) -> Column:
    """Check whether the establishment is active and public, and so eligible for reporting."""
    return (state == ACTIVE) & (cleaned_diffusion == PUBLIC)


def is_empty_record() -> Column:
    """Check whether all business columns are null. The result is never null."""
    return F.coalesce(*BUSINESS_COLUMNS).isNull()
