"""Erase legal units on request, with one audit entry per request.

A batch of requests is processed in three steps, in this order:

1. Append the audit entries, including row counts, to ``served_requests``.
2. Rewrite the raw table in one pass for all requests, along with every table that holds values
   copied from it.
3. Append the entries to the audit log.

Steps 2 and 3 are idempotent and driven by what step 1 stored, so after an interruption the next
call completes them using the counts taken before anything was erased. The warehouse tracks the
erased units, and later loads, restores and rebuilds redact them before writing.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.functions.dates import utc_timestamp_lit, utc_now
from regsnap.functions.predicates import any_of, null_as_false
from regsnap.operators.lookup import Lookup
from regsnap.operators.ordering import with_row_numbers
from regsnap.operators.reshape import union_all
from regsnap.operators.update import assign_where, update_where
from regsnap.plans.ingestion.export import get_snapshot_export_table
from regsnap.plans.models.fact import Model, get_daily_fact_table, fact_rows
from regsnap.sources.frames import records_to_df
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import RecoverableTable, Table, IdempotencyKey
from regsnap.sources.warehouse import MONTH_LABEL, RAW_EXTRACTS, Warehouse
from regsnap.vocabulary import (
    ERASED,
    ERASURE_ACTION,
    ERASURE_REQUEST,
    NOTHING_CHANGED,
    RESTRICTED,
    ROWS_CHANGED,
)

# Templates for the audit comment and the response to the requester, with and without changed rows.
_COMMENT_CHANGED = "Anonymisation effectuee : %d etablissement(s)"
_COMMENT_UNCHANGED = "SIREN introuvable ou deja anonymise"
_MESSAGE_CHANGED = "SIREN %s anonymise (%d ligne(s))"
_MESSAGE_UNCHANGED = "SIREN %s introuvable ou deja anonymise"

_REQUEST_ORDER = ("requested_at", "request_id")

_JSON_VALUE_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^,}]*+)'


@dataclass(frozen=True)
class ErasurePolicy:
    """Rules for redacting the rows of an erased legal unit.

    Attributes:
        columns: The text columns to redact. The row is also marked as restricted.
        include_null_status: Whether rows with a null diffusion status are erased too. Rows that are
            already restricted are always skipped.
    """

    columns: Sequence[str] = ("code_postal", "denomination_unite_legale")
    include_null_status: bool = False

    def applies(self) -> Column:
        """Return a non-null predicate for whether a requested unit's row should be erased."""
        return F.coalesce(
            F.col("statut_diffusion") != RESTRICTED, F.lit(self.include_null_status)
        )

    def values(self) -> dict[str, str]:
        return dict.fromkeys(self.columns, ERASED) | {"statut_diffusion": RESTRICTED}


RAW_POLICY = ErasurePolicy()
FACT_POLICY = ErasurePolicy(columns=("code_postal", "denomination"))


def filter_erasure_requests(requests: DataFrame) -> DataFrame:
    """Return only the erasure requests among the privacy requests."""
    return requests.filter(F.col("kind") == ERASURE_REQUEST)


def get_requested_units(requests: DataFrame) -> Lookup:
    """Return a lookup of the distinct SIRENs in the requests."""
    return Lookup(requests.select("siren").dropna().distinct(), "siren")


def get_first_requests(requests: DataFrame) -> Lookup:
    """Return a lookup from each requested SIREN to the ``request_id`` of its earliest request."""
    first_request_id = F.min(F.struct(*_REQUEST_ORDER))["request_id"].alias(
        "request_id"
    )
    return Lookup(
        requests.dropna(subset="siren").groupBy("siren").agg(first_request_id), "siren"
    )


def count_rows_to_erase(
    first_requests: Lookup,
    raw: DataFrame,
    policy: ErasurePolicy = RAW_POLICY,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that each request from :func:`get_first_requests` would change, per group."""
    erasable_df = first_requests.join(
        raw.filter(policy.applies()).select("siren", *group_by)
    )
    return erasable_df.groupBy("request_id", *group_by).count()


def build_audit_entries(
    requests: DataFrame,
    change_counts: DataFrame,
    audit_log: DataFrame,
    *,
    operator: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Build an audit entry, with ``request_id`` and ``message``, for each erasure request.

    The result is the same as processing the requests one by one in submission order: a unit's first
    request changes the rows counted by :func:`count_rows_to_erase` and later ones change nothing.
    Log IDs continue from the highest ID in ``audit_log``.
    """
    totals_df = change_counts.groupBy("request_id").agg(F.sum("count").alias("count"))
    joined_df = requests.join(totals_df, "request_id", "left").fillna({"count": 0})
    max_log_id = audit_log.agg(F.max("log_id")).first()[0] or 0

    has_changes = F.col("count") > 0
    comment = F.when(has_changes, F.format_string(_COMMENT_CHANGED, "count"))
    message = F.when(
        has_changes, F.format_string(_MESSAGE_CHANGED, "siren", "count")
    ).when(F.col("siren").isNotNull(), F.format_string(_MESSAGE_UNCHANGED, "siren"))
    return with_row_numbers(
        joined_df, _REQUEST_ORDER, "log_id", start=max_log_id + 1
    ).select(
        "request_id",
        "log_id",
        F.lit(ERASURE_ACTION).alias("action"),
        F.col("siren").alias("siren_concerne"),
        F.col("count").alias("nb_lignes_modifiees"),
        "motif",
        "demandeur",
        (F.lit(operator) if operator else F.current_user()).alias("effectue_par"),
        utc_timestamp_lit(now).alias("effectue_le"),
        F.when(has_changes, ROWS_CHANGED).otherwise(NOTHING_CHANGED).alias("statut"),
        comment.otherwise(_COMMENT_UNCHANGED).alias("commentaire"),
        message.alias("message"),
    )


def _apply_erasure_batch(
    warehouse: Warehouse,
    idempotency_key: IdempotencyKey,
    units: Lookup,
    policy: ErasurePolicy,
    affected_partitions: Mapping[str, int] | None = None,
) -> None:
    """Erase a recorded batch's units in all tables and append the batch to the audit log."""
    update_where(
        warehouse.raw, policy.applies(), policy.values(), units, affected_partitions
    )
    erase_in_copies(warehouse, units, policy)
    warehouse.audit_log.append(
        warehouse.served_requests.rows(idempotency_key.sequence), idempotency_key
    )


def process_erasure_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    *,
    policy: ErasurePolicy = RAW_POLICY,
    operator: str | None = None,
) -> DataFrame:
    """Process the pending erasure requests and return their audit entries."""
    served_requests = warehouse.served_requests
    raw = warehouse.raw
    previous_key, current_key = (
        IdempotencyKey("served_requests", served_requests.batches() + offset)
        for offset in (-1, 0)
    )
    if served_requests.exists() and not warehouse.audit_log.has_taken(previous_key):
        _apply_erasure_batch(
            warehouse,
            previous_key,
            get_logged_units(served_requests.rows(previous_key.sequence)),
            policy,
        )

    pending_df = filter_erasure_requests(requests).dropDuplicates(["request_id"])
    pending_df = checkpoint(
        pending_df.join(served_requests.rows(), "request_id", "left_anti")
    )
    if not served_requests.exists() or not pending_df.isEmpty():
        raw.recover()
        units = get_first_requests(pending_df).facing(raw.read())
        change_counts_df = checkpoint(
            count_rows_to_erase(units, raw.read(), policy, raw.partition_by)
        )
        audit_log_df = warehouse.audit_log.rows()
        served_requests.append(
            build_audit_entries(
                pending_df, change_counts_df, audit_log_df, operator=operator
            )
        )
        affected_partitions = dict(
            change_counts_df.groupBy(raw.partition_of_row()).sum("count").collect()
        )
        _apply_erasure_batch(warehouse, current_key, units, policy, affected_partitions)
    return served_requests.rows(current_key.sequence)


def erase_unit(
    warehouse: Warehouse,
    siren: str,
    reason: str | None,
    requester: str | None,
    policy: ErasurePolicy = RAW_POLICY,
) -> str:
    """Erase a single legal unit, log the erasure, and return the response for the requester."""
    request = {
        # Use a negative ID to avoid collisions with IDs in the request tables.
        "request_id": -1 - warehouse.served_requests.batches(),
        "kind": ERASURE_REQUEST,
        "siren": siren,
        "motif": reason,
        "demandeur": requester,
        "requested_at": utc_now(),
    }
    requests_df = records_to_df(warehouse.spark, [request], schemas.PRIVACY_REQUESTS)
    return (
        process_erasure_requests(warehouse, requests_df, policy=policy).first().message
    )


def _erase_in_fact(
    fact: Table, units: Lookup, policy: ErasurePolicy = FACT_POLICY
) -> int:
    """Redact the units in the live and retained fact versions; count the live rows changed."""
    values = policy.values()
    needs_update = any_of(
        ~F.col(name).eqNullSafe(value) for name, value in values.items()
    )
    for version in fact.kept_versions() if isinstance(fact, RecoverableTable) else ():
        update_where(version, needs_update, values, units)
    return update_where(fact, needs_update, values, units) if fact.exists() else 0


def propagate_erasures(
    fact: Table, requests: DataFrame, policy: ErasurePolicy = FACT_POLICY
) -> int:
    """Erase the requested units in the fact table regardless of status; count the changed rows.

    Incremental runs never reprocess a stored month, so the units would otherwise stay in cleartext.
    Table versions retained for rollback are redacted as well.
    """
    return _erase_in_fact(
        fact, get_requested_units(filter_erasure_requests(requests)), policy
    )


def get_logged_sirens(audit_log: DataFrame) -> DataFrame:
    """Return the ``siren`` of each logged erasure, regardless of its outcome."""
    erasures_df = audit_log.filter(F.col("action") == ERASURE_ACTION)
    return erasures_df.select(F.col("siren_concerne").alias("siren"))


def get_logged_units(audit_log: DataFrame) -> Lookup:
    """Return a lookup of the distinct SIRENs from :func:`get_logged_sirens`."""
    return get_requested_units(get_logged_sirens(audit_log))


def get_erased_units(warehouse: Warehouse) -> Lookup | None:
    """Return the units with a completed or in-progress erasure, or None if no log exists yet."""
    served_requests = warehouse.served_requests
    audit_log = warehouse.audit_log
    if not served_requests.exists() and not audit_log.exists():
        return None
    return get_requested_units(
        get_logged_sirens(served_requests.rows()).union(
            get_logged_sirens(audit_log.rows())
        )
    )


def build_redacted_fact_model(units: Lookup | None) -> Model:
    """Build a fact model that redacts all rows of the given units."""

    def build_redacted_rows(raw: DataFrame, **options) -> DataFrame:
        flagged_df = units.regrouped(
            units.flag(fact_rows(raw, **options), "_erased"), MONTH_LABEL
        )
        return assign_where(flagged_df, F.col("_erased"), FACT_POLICY.values()).drop(
            "_erased"
        )

    return build_redacted_rows if units else fact_rows


def get_fact_model_with_erasures(*warehouses: Warehouse) -> Model:
    """Return the fact model with the erasures of all given warehouses applied.

    An erasure leaves some raw rows unchanged, so a rebuild would otherwise restore their values.
    """
    lookups = [
        units for warehouse in warehouses if (units := get_erased_units(warehouse))
    ]
    if len(lookups) > 1:
        lookups = [get_requested_units(union_all(units.entries for units in lookups))]
    return build_redacted_fact_model(lookups[0] if lookups else None)


def _build_redaction_values(
    policy: ErasurePolicy, columns: Sequence[str]
) -> dict[str, Column | str]:
    """Return the policy's replacements, also applied to the ``delivered_values`` JSON if present."""
    values = policy.values()
    if "delivered_values" in columns:
        redacted_json = F.col("delivered_values")
        for name, value in values.items():
            field_pattern = f'(?i)([{{,]"{re.escape(name)}":){_JSON_VALUE_PATTERN}'
            redacted_json = F.regexp_replace(
                redacted_json, field_pattern, f'$1"{value}"'
            )
        values["delivered_values"] = redacted_json
    return values


def _has_unmatched_columns() -> Column:
    """Match unredacted delivered rows with no status, whose unit name could be under any header."""
    return F.isnull("statut_diffusion") & (F.col("delivered_values") != ERASED)


def redact_erased_units(
    df: DataFrame, units: Lookup | None, policy: ErasurePolicy = RAW_POLICY
) -> DataFrame:
    """Redact raw or delivered rows as if they had already been stored when the units were erased."""
    if not units:
        return df
    is_erased = F.col("_erased")
    flagged_df = units.regrouped(units.flag(df, "_erased"), "annee", "mois")
    flagged_df = assign_where(
        flagged_df,
        is_erased & policy.applies(),
        _build_redaction_values(policy, df.columns),
    )
    payload_redaction = {"delivered_values": ERASED}
    return assign_where(
        flagged_df, is_erased & _has_unmatched_columns(), payload_redaction
    ).drop("_erased")


def erase_in_side_tables(
    warehouse: Warehouse, units: Lookup, policy: ErasurePolicy = RAW_POLICY
) -> int:
    """Apply the raw table's erasure to all other tables holding raw rows; count the changed rows."""
    tables = [
        warehouse.rejected_rows,
        warehouse.removed_rows,
        *map(warehouse.table, RAW_EXTRACTS),
    ]
    tables += [
        warehouse.distinct_rows,
        warehouse.screened_rows,
        get_snapshot_export_table(warehouse),
    ]
    return sum(
        update_where(
            table,
            policy.applies(),
            _build_redaction_values(policy, table.schema().names),
            units,
        )
        for table in tables
        if table.exists()
    )


def erase_in_copies(warehouse: Warehouse, units: Lookup, policy: ErasurePolicy) -> None:
    """Propagate an erasure to the fact tables, side tables and exported snapshots.

    The mart and the masked and pseudonymised exports contain no unit names. They pick up the
    erasure when their next run fully overwrites them.
    """
    for fact in (warehouse.fact, warehouse.current_fact, warehouse.corrections):
        _erase_in_fact(fact, units)
    _erase_in_fact(get_daily_fact_table(warehouse), units)
    erase_in_side_tables(warehouse, units, policy)
    if warehouse.rejected_rows.exists():
        update_where(
            warehouse.rejected_rows,
            _has_unmatched_columns(),
            {"delivered_values": ERASED},
            units,
        )


def suppress_erased(
    raw: DataFrame, audit_log: DataFrame, policy: ErasurePolicy = RAW_POLICY
) -> DataFrame:
    """Redact rows loaded at or after their unit's erasure and flag them as ``suppressed``.

    A log entry with a null timestamp is treated as older than every load.
    """
    erased_since = F.min(
        F.coalesce("effectue_le", utc_timestamp_lit(datetime.min))
    ).alias("erased_since")
    erasures_df = audit_log.filter(F.col("action") == ERASURE_ACTION)
    units = Lookup(
        erasures_df.groupBy(F.col("siren_concerne").alias("siren")).agg(erased_since),
        "siren",
    )
    should_suppress = policy.applies() & null_as_false(
        F.col("erased_since") <= F.col("loaded_at")
    )
    joined_df = units.regrouped(units.join(raw, "left"), "annee", "mois")
    flagged_df = joined_df.withColumn("suppressed", should_suppress).drop(
        "erased_since"
    )
    return assign_where(flagged_df, F.col("suppressed"), policy.values())
