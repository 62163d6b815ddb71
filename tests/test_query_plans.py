"""Tests for the query plan properties that determine whether jobs scale to large tables."""

import re

import pytest

from regsnap.functions.keys import in_months
from regsnap.operators import lookup
from regsnap.plans.models.fact import fact_rows
from regsnap.plans.models.mart import aggregate_to_mart
from regsnap.plans.models.staging import build_actives, build_staging
from regsnap.plans.privacy.reports import build_unit_access_report
from regsnap.plans.profiling.jobs import grain_duplicates, hollow_rows_repair
from regsnap.settings import RUN_DATE
from regsnap.sources.dataset import read_raw
from regsnap.sources.scratch import checkpoint
from tests.made_up import make_raw_df, raw_row
from tests.query_plans import plan_lines, explain_plan
from tests.sessions import LARGE_DATA_SETTINGS, new_isolated_session


@pytest.fixture
def raw(spark, data_root):
    return read_raw(spark, data_root / "sf0.001")


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


def test_fact_requires_no_shuffle(raw):
    assert count_shuffles(fact_rows(raw)) == 0


def test_mart_shuffles_once_with_predicate_pushdown_and_column_pruning(raw):
    mart_df = aggregate_to_mart(build_actives(build_staging(raw)), RUN_DATE)
    assert count_shuffles(mart_df) == 1
    assert "partial_count" in explain_plan(mart_df)
    assert "EqualTo(etat_admin_etab,Actif)" in plan_lines(mart_df, "PushedFilters")
    assert "denomination_unite_legale" not in plan_lines(mart_df, "ReadSchema")


def test_month_and_unit_filters_are_pushed_down(raw):
    assert "EqualTo(annee,2026)" in plan_lines(
        raw.filter(in_months(["2026-05"])), "PushedFilters"
    )
    assert "EqualTo(siren,000000001)" in plan_lines(
        build_unit_access_report(raw, "000000001"), "PushedFilters"
    )


def test_month_filter_prunes_raw_table_partitions(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, [raw_row(mois=1), raw_row(mois=2)]))
    february_df = warehouse.raw.rows_by_month().filter(in_months(["2026-02"]))
    assert "2026-02" in plan_lines(february_df, "PartitionFilters")
    assert february_df.count() == 1


@pytest.mark.parametrize("job", [grain_duplicates, hollow_rows_repair])
def test_salted_join_reuses_key_counts(spark, data_root, job, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(explain_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(lookup, "checkpoint", checkpoint_spy)
    plans.append(
        explain_plan(
            job(new_isolated_session(spark, LARGE_DATA_SETTINGS), data_root / "sf0.001")
        )
    )
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet", "\n".join(plans), re.MULTILINE)) == 2
    )
