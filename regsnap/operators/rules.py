"""Declarative data quality rules, with hundreds evaluated in a single table scan.

Only a ``unique`` rule needs its own scan and shuffle, and it reads only its key columns.
Null values violate only ``not_null`` rules.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from regsnap.functions.predicates import any_of, null_as_false
from regsnap.functions.text import quoted
from regsnap.operators.conform import fields_by_name
from regsnap.operators.reshape import alias_columns
from regsnap.session import run_concurrently

ERROR = "error"
WARN = "warn"
PASS = "pass"
FAIL = "fail"

_ROW_LEVEL_KINDS = ("not_null", "accepted_values", "length", "between")

# Per-scan limits. Each list of accepted values adds a grouping column and a distinct count.
_MAX_COUNTS_PER_SCAN = 500
_MAX_VALUE_LISTS_PER_SCAN = 32


@dataclass(frozen=True)
class Rule:
    """A data quality check on a table.

    Attributes:
        kind: The type of check, which defines what counts as a failure: null rows for ``not_null``,
            duplicate values for ``unique``, distinct invalid values for ``accepted_values``, rows
            out of bounds for ``length`` and ``between``, and 1 for a ``row_count`` out of bounds.
        columns: The column to check, case-insensitive; several for ``unique``, none for
            ``row_count``.
        accepted: The accepted values, as strings.
        min_value: Inclusive lower bound; None means unbounded.
        max_value: Inclusive upper bound; None means unbounded.
        mostly: The minimum fraction of non-null rows for ``not_null`` to pass.
        severity: ``warn`` to report failures as warnings.
        rule_id: The rule's ID in the table that declares it.
        where: A SQL predicate that selects the rows the rule applies to.
    """

    kind: str
    columns: tuple[str, ...] = ()
    accepted: tuple[str, ...] = ()
    min_value: int | None = None
    max_value: int | None = None
    mostly: float | None = None
    severity: str = ERROR
    rule_id: int | None = None
    where: str = "true"

    @property
    def column_name(self) -> str | None:
        return ",".join(self.columns) or None

    def can_run(self, schema: StructType) -> bool:
        """Return whether the rule kind is supported and the schema has compatible columns."""
        if self.kind == "row_count":
            return True
        fields = [fields_by_name(schema).get(name.lower()) for name in self.columns]
        if not fields or None in fields:
            return False
        if self.kind == "between" and not isinstance(fields[0].dataType, NumericType):
            return False
        return self.kind == "unique" or (
            self.kind in _ROW_LEVEL_KINDS and len(fields) == 1
        )

    def text(self) -> Column:
        """Return the checked column cast to string."""
        return F.col(quoted(self.columns[0])).cast("string")

    def is_broken(self) -> Column:
        """Return a non-null predicate for rows that violate the rule. Row-level rules only."""
        if self.kind not in _ROW_LEVEL_KINDS:
            raise ValueError(f"a {self.kind} rule does not judge single rows")
        value = F.col(quoted(self.columns[0]))
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "accepted_values":
            return value.isNotNull() & ~self.text().isin(*self.accepted)
        checked_value = F.length(self.text()) if self.kind == "length" else value
        return null_as_false(any_of(self.out_of_bounds(checked_value)))

    def out_of_bounds(self, value: Column | int) -> list:
        """Return one out-of-range comparison for each bound that the rule defines."""
        below = [] if self.min_value is None else [value < self.min_value]
        above = [] if self.max_value is None else [value > self.max_value]
        return below + above


def not_null(
    column: str, *, mostly: float | None = None, severity: str = ERROR
) -> Rule:
    """Require a non-null value in every row, or in at least the fraction ``mostly`` of rows."""
    return Rule("not_null", (column,), mostly=mostly, severity=severity)


def unique(*columns: str, severity: str = ERROR) -> Rule:
    """Require the combination of columns to be unique."""
    return Rule("unique", columns, severity=severity)


def accepted_values(
    column: str, values: Iterable[str | int], *, severity: str = ERROR
) -> Rule:
    """Require the column to contain only the given values."""
    return Rule(
        "accepted_values", (column,), tuple(map(str, values)), severity=severity
    )


def length(column: str, num_chars: int, *, severity: str = ERROR) -> Rule:
    """Require every value to have exactly ``num_chars`` characters."""
    return Rule(
        "length", (column,), min_value=num_chars, max_value=num_chars, severity=severity
    )


def between(
    column: str, low: int | None, high: int | None, *, severity: str = ERROR
) -> Rule:
    """Require every value to be within the inclusive bounds."""
    return Rule("between", (column,), min_value=low, max_value=high, severity=severity)


def row_count(low: int | None, high: int | None, *, severity: str = ERROR) -> Rule:
    """Require the row count to be within the inclusive bounds."""
    return Rule("row_count", min_value=low, max_value=high, severity=severity)


@dataclass(frozen=True)
class RuleResult:
    """The result of evaluating a rule. ``failures`` is None if the rule could not run."""

    rule: Rule
    rows_tested: int
    failures: int | None

    @property
    def status(self) -> str:
        if self.failures is None:
            return ERROR
        if self.failures == 0 or self._is_mostly_filled():
            return PASS
        return WARN if self.rule.severity == WARN else FAIL

    def _is_mostly_filled(self) -> bool:
        if self.rule.kind != "not_null" or self.rule.mostly is None:
            return False
        return (self.rows_tested - self.failures) / self.rows_tested >= self.rule.mostly


def _get_metric_key(rule: Rule) -> Rule:
    """Reset the fields that do not affect the metric, so equivalent rules are computed once."""
    return replace(rule, mostly=None, severity=ERROR, rule_id=None)


def _get_row_count_key(rule: Rule) -> Rule:
    """Return the metric key for the number of rows that the rule applies to."""
    return Rule("row_count", where=rule.where)


def _scan(
    rows: DataFrame, counts: Sequence[Rule], lists: Sequence[Rule]
) -> dict[Rule, int]:
    """Count rows for the rules in ``counts`` and distinct invalid values for those in ``lists``.

    Rows are grouped by their invalid values, which collapses all valid rows into a single group
    before the shuffle. The distinct invalid values are then counted over the few remaining groups.
    """

    def should_count(rule: Rule) -> Column:
        return F.expr(rule.where) & (
            F.lit(True) if rule.kind == "row_count" else rule.is_broken()
        )

    invalid_values = {
        f"value_{n}": F.when(should_count(rule), rule.text())
        for n, rule in enumerate(lists)
    }
    count_aggs = {
        f"count_{n}": F.count_if(should_count(rule)) for n, rule in enumerate(counts)
    }
    groups = rows.groupBy(*alias_columns(invalid_values)).agg(
        F.count("*"), *alias_columns(count_aggs)
    )
    totals = groups.agg(
        *map(F.sum, count_aggs), *map(F.count_distinct, invalid_values)
    ).first()
    return {
        rule: total or 0 for rule, total in zip([*counts, *lists], totals, strict=True)
    }


def find_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``count``, ignoring keys that contain a null."""
    keys = [quoted(name) for name in columns]
    return rows.select(keys).dropna().groupBy(keys).count().filter(F.col("count") > 1)


def _count_duplicate_keys(rows: DataFrame, rule: Rule) -> dict[Rule, int]:
    return {rule: find_duplicate_keys(rows.filter(rule.where), rule.columns).count()}


def run_rules(rows: DataFrame, rules: Sequence[Rule]) -> list[RuleResult]:
    """Evaluate the rules and return one result each. A rule that cannot run blocks no others."""
    runnable = dict.fromkeys(
        _get_metric_key(rule) for rule in rules if rule.can_run(rows.schema)
    )

    def filter_by_kind(*kinds: str) -> list[Rule]:
        return [rule for rule in runnable if rule.kind in kinds]

    counts = [
        *dict.fromkeys(map(_get_row_count_key, rules)),
        *filter_by_kind("not_null", "length", "between"),
    ]
    lists = batched(filter_by_kind("accepted_values"), _MAX_VALUE_LISTS_PER_SCAN)
    scans = zip_longest(batched(counts, _MAX_COUNTS_PER_SCAN), lists, fillvalue=())
    jobs = [partial(_scan, rows, *scan) for scan in scans]
    jobs += [
        partial(_count_duplicate_keys, rows, rule) for rule in filter_by_kind("unique")
    ]
    metrics = dict(
        item
        for job_metrics in run_concurrently(rows.sparkSession, *jobs)
        for item in job_metrics.items()
    )

    def build_result(rule: Rule) -> RuleResult:
        rows_tested = metrics[_get_row_count_key(rule)]
        if rule.kind == "row_count":
            return RuleResult(
                rule, rows_tested, int(any(rule.out_of_bounds(rows_tested)))
            )
        return RuleResult(rule, rows_tested, metrics.get(_get_metric_key(rule)))

    return [build_result(rule) for rule in rules]


def violates_any_rule(rules: Iterable[Rule]) -> Column:
    """Return a non-null predicate for rows that violate at least one of the row-level rules."""
    return any_of(rule.is_broken() for rule in rules)


def get_failing_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and row-level rule that it violates.

    The output has ``column_name``, ``kind`` and ``bad_value``, followed by the input columns.
    """
    checks = [
        F.struct(
            F.lit(rule.column_name).alias("column_name"),
            F.lit(rule.kind).alias("kind"),
            rule.text().alias("bad_value"),
            rule.is_broken().alias("_broken"),
        )
        for rule in rules
    ]
    failing_rows = rows.filter(violates_any_rule(rules))
    return (
        failing_rows.select(F.inline(F.array(*checks)), "*")
        .filter("_broken")
        .drop("_broken")
    )
