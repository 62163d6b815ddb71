"""Data quality test suites for each model, and recording of results in the test history."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from regsnap import schemas
from regsnap.functions.dates import utc_now
from regsnap.functions.keys import month_label
from regsnap.functions.numbers import sum_where
from regsnap.functions.text import is_full_match
from regsnap.operators.reshape import aggregate_column_metrics, union_all
from regsnap.operators.rules import (
    ERROR,
    FAIL,
    PASS,
    WARN,
    RuleResult,
    Rule,
    accepted_values,
    between,
    length,
    not_null,
    row_count,
    run_rules,
    unique,
)
from regsnap.plans.models.fact import FACT_KEY, LOAD_TIME_COLUMN
from regsnap.plans.models.mart import MART_GRAIN
from regsnap.plans.models.staging import STAGING_VIEW
from regsnap.sources.frames import records_to_df
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import AppendTable, IdempotencyKey
from regsnap.sources.warehouse import FACT_TABLE, MONTH_LABEL, RAW_TABLE
from regsnap.vocabulary import (
    ACTIVE,
    CLOSED,
    FIRST_YEAR,
    LAST_YEAR,
    PUBLIC,
    RESTRICTED,
    SIRET_LENGTH,
)

# Model name recorded in the test history for each layer.
MODEL_NAMES = {"raw": RAW_TABLE, "staging": STAGING_VIEW, "fact": FACT_TABLE}

# Accepted values: establishment states, the department that the feed covers, and months.
_VALID_STATES = (ACTIVE, CLOSED)
_VALID_DEPARTMENTS = ("44",)
_VALID_MONTHS = range(1, 13)

SOURCE_RULES = (
    not_null("siret"),
    not_null("siren"),
    accepted_values("statut_diffusion", (PUBLIC, RESTRICTED)),
    accepted_values("etat_admin_etab", _VALID_STATES),
    accepted_values("etat_admin_ul", ("Active", "Cessée")),
    accepted_values("etablissement_siege", ("oui", "non")),
    accepted_values("code_departement", _VALID_DEPARTMENTS),
)

# Incomplete rows with a null state are a known defect of the feed, so state tests only warn here.
STAGING_RULES = (
    not_null("siret"),
    not_null("siren"),
    not_null("etat_etablissement", severity=WARN),
    not_null("annee_snapshot"),
    not_null("mois_snapshot"),
    accepted_values("etat_etablissement", _VALID_STATES, severity=WARN),
    accepted_values("est_siege", ("true", "false")),
    accepted_values("code_departement", _VALID_DEPARTMENTS),
    accepted_values("mois_snapshot", _VALID_MONTHS),
)

# Fact row count bounds. Too few rows suggest truncation; too many suggest duplicate loads.
MIN_ROW_COUNT = 1_000
MAX_ROW_COUNT = 1_000_000

FACT_RULES = (
    row_count(MIN_ROW_COUNT, MAX_ROW_COUNT),
    not_null(FACT_KEY),
    not_null("siret"),
    not_null("siren"),
    not_null("etat_etablissement"),
    not_null("annee_snapshot"),
    not_null("mois_snapshot"),
    not_null(MONTH_LABEL),
    not_null(LOAD_TIME_COLUMN),
    unique(FACT_KEY),
    length("siret", SIRET_LENGTH),
    accepted_values("etat_etablissement", _VALID_STATES),
    accepted_values("mois_snapshot", _VALID_MONTHS),
    between("annee_snapshot", FIRST_YEAR, LAST_YEAR),
)

RULES_BY_LAYER = {"raw": SOURCE_RULES, "staging": STAGING_RULES, "fact": FACT_RULES}

# Minimum expected fraction of non-null values for each staging column.
COMPLETENESS_THRESHOLDS = {
    "etat_etablissement": 0.25,
    "code_postal": 0.25,
    "date_creation_etab": 1.0,
}

# The number of declared rules is unbounded, so they are read, run and checkpointed in batches.
RULE_BATCH_SIZE = 10_000

_RESULT_IDS_PER_RUN = 10**10


def record_run(
    history: AppendTable,
    results: Mapping[str, Iterable[RuleResult]],
    idempotency_key: IdempotencyKey | None = None,
) -> DataFrame:
    """Append the results of one or more models as a single new run and return the stored rows."""
    run_id = history.batches() + 1
    detected_at = utc_now()
    flattened = (
        (model, result)
        for model, model_results in results.items()
        for result in model_results
    )
    records = (
        {
            "result_id": run_id * _RESULT_IDS_PER_RUN + index,
            "run_id": run_id,
            "model_name": model,
            "column_name": result.rule.column_name,
            "kind": result.rule.kind,
            "severity": result.rule.severity,
            "status": result.status,
            "failures": result.failures,
            "detected_at": detected_at,
            "rows_tested": result.rows_tested,
            "rule_id": result.rule.rule_id,
        }
        for index, (model, result) in enumerate(flattened)
    )
    batch_dfs = []
    while len(batch := list(islice(records, RULE_BATCH_SIZE))) == RULE_BATCH_SIZE:
        batch_dfs.append(
            checkpoint(records_to_df(history.spark, batch, schemas.TEST_HISTORY))
        )
    batch_dfs.append(records_to_df(history.spark, batch, schemas.TEST_HISTORY))
    return history.rows(history.append(union_all(batch_dfs), idempotency_key))


def parse_declared_rules(rules_df: DataFrame) -> Iterator[Rule]:
    """Yield one rule per row of a DataFrame with the ``schemas.QUALITY_RULES`` schema."""
    for row in rules_df.orderBy("rule_id").toLocalIterator():
        yield Rule(
            kind=row.kind,
            columns=() if row.column_name is None else (row.column_name,),
            accepted=tuple(value for value in row.accepted or () if value is not None),
            min_value=row.min_value,
            max_value=row.max_value,
            mostly=row.mostly,
            severity=WARN if row.severity == WARN else ERROR,
            rule_id=row.rule_id,
        )


def run_declared_rules(df: DataFrame, rules_df: DataFrame) -> Iterator[RuleResult]:
    """Run declared rules in batches. Only string and integer columns are supported."""
    testable_cols = [
        f.name for f in df.schema if isinstance(f.dataType, StringType | IntegralType)
    ]
    for rules in batched(parse_declared_rules(rules_df), RULE_BATCH_SIZE):
        yield from run_rules(df.select(testable_cols), rules)


def check_completeness(
    staging_df: DataFrame, thresholds: Mapping[str, float] = COMPLETENESS_THRESHOLDS
) -> DataFrame:
    """Warn when a column's non-null rate is below threshold, per month and over ``all`` months."""
    monthly_counts_df = staging_df.groupBy("annee_snapshot", "mois_snapshot").agg(
        F.count("*").alias("rows"),
        *[F.count(name).alias(f"{name}_filled") for name in thresholds],
    )
    scopes = F.array(month_label("annee_snapshot", "mois_snapshot"), F.lit("all"))

    def build_metrics(name: str) -> dict[str, Column]:
        total_rows = F.sum("rows")
        non_null_rows = F.sum(f"{name}_filled")
        return {
            "mostly": F.lit(float(thresholds[name])),
            "rows_tested": total_rows,
            "filled_rows": non_null_rows,
            "status": F.when(
                non_null_rows / total_rows >= thresholds[name], PASS
            ).otherwise(WARN),
        }

    scoped_df = monthly_counts_df.withColumn("snapshot", F.explode(scopes))
    return aggregate_column_metrics(
        scoped_df, thresholds, build_metrics, by=["snapshot"]
    ).select(
        "column_name", "snapshot", "mostly", "rows_tested", "filled_rows", "status"
    )


def run_mart_checks(mart_df: DataFrame) -> DataFrame:
    """Count the mart rows with null or malformed codes, or with duplicate grain keys."""
    failure_conditions = {"grain": F.col("count") > 1}
    for code_col in ("code_postal", "code_commune"):
        failure_conditions[f"{code_col}_filled"] = F.col(code_col).isNull()
        failure_conditions[f"{code_col}_format"] = ~is_full_match(
            F.col(code_col), "[0-9]{5}"
        )

    def build_metrics(test_name: str) -> dict[str, Column]:
        failures = sum_where(failure_conditions[test_name], "count")
        return {
            "rows_tested": sum_where(F.lit(True), "count"),
            "failures": failures,
            "status": F.when(failures > 0, FAIL).otherwise(PASS),
        }

    results_df = aggregate_column_metrics(
        mart_df.groupBy(*MART_GRAIN).count(), failure_conditions, build_metrics
    )
    return results_df.withColumnRenamed("column_name", "test_name")
