"""Build the models in dependency order and run their data quality tests."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from regsnap import schemas
from regsnap.functions.dates import utc_now
from regsnap.functions.keys import is_future
from regsnap.functions.predicates import has_plausible_month
from regsnap.operators.rules import (
    ERROR,
    FAIL,
    PASS,
    WARN,
    RuleResult,
    Rule,
    row_count,
    run_rules,
)
from regsnap.plans.models.fact import build_fact, count_months
from regsnap.plans.models.mart import aggregate_to_mart
from regsnap.plans.models.staging import (
    build_actives,
    publish_staging_view,
    add_staging_columns,
    build_staging,
)
from regsnap.plans.privacy.erasure import get_fact_model_with_erasures
from regsnap.plans.quality import suites
from regsnap.session import run_concurrently
from regsnap.sources.frames import records_to_df
from regsnap.sources.tables import IdempotencyKey
from regsnap.sources.warehouse import SnapshotTable, Warehouse

LAYERS = ("raw", "staging", "actives", "fact", "mart")

SKIPPED = "skipped"


@dataclass(frozen=True)
class LayerReport:
    """Build and test results for one layer. ``row_count`` is None if the layer was skipped."""

    layer: str
    row_count: int | None = None
    results: Sequence[RuleResult] = ()

    @property
    def status(self) -> str:
        statuses = {result.status for result in self.results}
        if self.row_count is None:
            return SKIPPED
        if statuses & {FAIL, ERROR}:
            return FAIL
        return WARN if WARN in statuses else PASS

    def log_entry(self) -> dict:
        status_counts = Counter(result.status for result in self.results)
        return {
            "layer": self.layer,
            "status": self.status,
            "row_count": self.row_count,
            "tests_run": len(self.results),
            "tests_passed": status_counts[PASS],
            "tests_warned": status_counts[WARN],
            "tests_failed": status_counts[FAIL] + status_counts[ERROR],
            "built_at": utc_now(),
        }


def _rewrite_rule_for_raw(rule: Rule, layer: str) -> Rule:
    """Rewrite a layer's rule to run against the output of :func:`add_staging_columns`."""
    staged_columns = tuple(f"staged_{name}" for name in rule.columns)
    return (
        rule
        if layer == "raw"
        else replace(rule, columns=staged_columns, where=f"in_{layer}")
    )


@dataclass(frozen=True)
class Build:
    """A single run that builds and tests each model layer and logs the results.

    Every step is idempotent, and test results are recorded in one write at the end, so an
    interrupted build can safely be rerun.

    Attributes:
        warehouse: Warehouse that stores the fact table, the mart and the logs.
        raw_rows: Raw rows to build from.
        run_date: Reference date for age calculations in the mart.
        raw_path: Directory containing exactly ``raw_rows``. If set, the staging view is published.
        full_refresh: Whether to overwrite the fact table instead of loading it incrementally.
        hold_future: Whether the fact table excludes rows labelled after the run date's month.
        origins: Source warehouses of the raw rows, whose erasures also apply to the fact table.
        raw_table: Table backing ``raw_rows``, used to list months from its partition directories.
    """

    warehouse: Warehouse
    raw_rows: DataFrame
    run_date: date
    raw_path: str | None = None
    full_refresh: bool = False
    hold_future: bool = False
    origins: Sequence[Warehouse] = ()
    raw_table: SnapshotTable | None = None

    @classmethod
    def of(cls, warehouse: Warehouse, run_date: date) -> "Build":
        """Create a build from the warehouse's own raw table."""
        raw_table = warehouse.raw
        return cls(
            warehouse,
            raw_table.rows_by_month(),
            run_date,
            raw_table.path,
            raw_table=raw_table,
        )

    def run(self, layers: Collection[str] = LAYERS) -> DataFrame:
        """Build and test the given layers, continuing on test failures, and return the log entries.

        Staging and actives are not materialized, so no layer has to wait for another.
        """
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(f"unknown layers: {sorted(unknown)}")
        return self._record(self._build([layer for layer in LAYERS if layer in layers]))

    def run_gated(self) -> DataFrame:
        """Like :meth:`run`, but skip downstream layers if a test fails. Warnings do not block."""
        reports = []
        for layers in (["raw"], ["staging"], ["fact", "mart"]):
            blocked = any(report.status == FAIL for report in reports)
            reports += map(LayerReport, layers) if blocked else self._build(layers)
        return self._record(reports)

    def store_fact(self) -> None:
        """Build the fact table in full or incrementally load newer months."""
        raw = (
            self.raw_rows.filter(~is_future(self.run_date))
            if self.hold_future
            else self.raw_rows
        )
        fact_table = self.warehouse.fact
        month_count = None
        if self.raw_table and (self.full_refresh or not fact_table.exists()):
            # Dated months are known from the partitions, so only undated rows need to be scanned.
            undated_df = raw.filter(~has_plausible_month())
            month_count = len(self.raw_table.dated_months()) + count_months(
                fact_table, undated_df
            )
        model = get_fact_model_with_erasures(self.warehouse, *self.origins)
        build_fact(
            fact_table, raw, model, full_refresh=self.full_refresh, months=month_count
        )

    def store_mart(self) -> None:
        """Rebuild and overwrite the mart."""
        self.warehouse.mart.replace(
            aggregate_to_mart(
                build_actives(build_staging(self.raw_rows)), self.run_date
            )
        )

    def _publish_staging(self) -> None:
        # The view infers its schema from a data file, and an empty table may not have one.
        if self.raw_path and not (self.raw_table and self.raw_rows.isEmpty()):
            publish_staging_view(self.warehouse.spark, self.raw_path)

    def _unstored(self, layers: Sequence[str]) -> list[LayerReport]:
        """Count and test the raw layer and its non-materialized views in a single scan."""
        if "staging" in layers:
            self._publish_staging()
        layer_rules = {
            layer: [row_count(None, None), *suites.RULES_BY_LAYER.get(layer, ())]
            for layer in layers
        }
        rules = [
            _rewrite_rule_for_raw(rule, layer)
            for layer in layers
            for rule in layer_rules[layer]
        ]
        result_iter = iter(run_rules(add_staging_columns(self.raw_rows), rules))
        reports = []
        for layer in layers:
            count_result, *results = [
                replace(next(result_iter), rule=rule) for rule in layer_rules[layer]
            ]
            reports.append(LayerReport(layer, count_result.rows_tested, results))
        return reports

    def _fact(self) -> LayerReport:
        self.store_fact()
        results = run_rules(self.warehouse.fact.rows(), suites.FACT_RULES)
        return LayerReport("fact", results[0].rows_tested, results)

    def _mart(self) -> LayerReport:
        self.store_mart()
        return LayerReport("mart", self.warehouse.mart.read().count())

    def _build(self, layers: Sequence[str]) -> list[LayerReport]:
        table_builders = {"fact": self._fact, "mart": self._mart}
        view_reports, *table_reports = run_concurrently(
            self.warehouse.spark,
            lambda: self._unstored(
                [layer for layer in layers if layer not in table_builders]
            ),
            *[table_builders[layer] for layer in layers if layer in table_builders],
        )
        return view_reports + table_reports

    def _record(self, reports: Sequence[LayerReport]) -> DataFrame:
        """Append to the test history (at most once per logged build), then to the build log."""
        log = self.warehouse.build_log
        if results := {
            suites.MODEL_NAMES[r.layer]: r.results for r in reports if r.results
        }:
            suites.record_run(
                self.warehouse.test_history,
                results,
                IdempotencyKey("build", log.batches()),
            )
        entries = records_to_df(
            log.spark, [report.log_entry() for report in reports], schemas.BUILD_LOG
        )
        return log.rows(log.append(entries))
