"""Validate the closure risk model on holdout months and commune clusters against their definition."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from regsnap.functions.keys import month_index
from regsnap.plans.analytics import jobs
from regsnap.plans.analytics.closure_risk import predict_closure_risk
from regsnap.plans.analytics.segments import cluster_communes_by_activity
from regsnap.settings import TRAINING_MONTH
from regsnap.sources.dataset import read_raw
from regsnap.sql_definitions import with_common_rows
from tests.comparison import fetch_rows
from tests.made_up import make_df, count_values

OUTCOMES_SQL = """
SELECT now.siret, later.etat_admin_etab = 'Fermé'
FROM winning_rows now
LEFT JOIN winning_rows later ON later.siret = now.siret AND later.month_no = now.month_no + 6
WHERE now.partition_annee_mois = '2025-12' AND now.etat_admin_etab = 'Actif'
"""

DIVISIONS_SQL = """
SELECT DISTINCT code_commune, activite_principale_etab[:2], siret
FROM active_rows
WHERE code_commune IS NOT NULL AND activite_principale_etab IS NOT NULL
"""


def test_scores_every_active_establishment(spark, data_dir):
    predictions = jobs.closure_risk_model(spark, data_dir).collect()
    expected = Counter(fetch_rows(with_common_rows(OUTCOMES_SQL), data_dir))
    assert Counter((row.siret, row.closed) for row in predictions) == expected
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_risk_scores_meet_minimum_auc_on_holdout_months(spark, data_root):
    predictions = jobs.closure_risk_model(spark, data_root / "sf0.1").collect()
    closed, survived = (
        np.array([r.risk for r in predictions if r.closed is c]) for c in (True, False)
    )
    assert min(len(closed), len(survived)) >= 300
    assert (np.sign(closed[:, None] - survived).mean() + 1) / 2 >= 0.65


def test_risk_scores_are_independent_of_future_data_and_partitioning(spark, data_root):
    raw_df, (year, month) = read_raw(spark, data_root / "sf0.01"), TRAINING_MONTH
    past_df = raw_df.filter(month_index() < year * 12 + month).repartition(5)
    full_scores, past_scores = (
        count_values(predict_closure_risk(df, year, month), "siret", "risk")
        for df in (raw_df, past_df)
    )
    assert full_scores == past_scores
    assert len({risk for _, risk in full_scores}) > 10


def test_each_commune_is_assigned_to_nearest_centroid(spark, data_dir):
    counts = defaultdict(Counter)
    for commune, division, _ in fetch_rows(with_common_rows(DIVISIONS_SQL), data_dir):
        counts[commune][division] += 1
    divisions = sorted(set().union(*counts.values()))
    profiles = {
        commune: np.array([division_counts[division] for division in divisions])
        / division_counts.total()
        for commune, division_counts in counts.items()
        if division_counts.total() >= 5
    }

    assignments = jobs.commune_activity_segments(spark, data_dir).collect()
    assert sorted(row.code_commune for row in assignments) == sorted(profiles)
    segments = range(min(4, len({tuple(profile) for profile in profiles.values()})))
    assert {row.segment for row in assignments} == set(segments)
    members = [
        [profiles[r.code_commune] for r in assignments if r.segment == s]
        for s in segments
    ]
    for row in assignments:
        distances = [
            np.linalg.norm(profiles[row.code_commune] - np.mean(m, 0)) for m in members
        ]
        assert row.triples == counts[row.code_commune].total()
        assert row.distance == pytest.approx(distances[row.segment], abs=1e-9)
        assert row.distance <= min(distances) + 1e-9


def test_clustering_few_distinct_profiles_ignores_row_order_and_duplicates(spark):
    divisions = ["10"] * 40 + ["20", "30", "\U0001d518"]
    rows = [
        (f"c{n}", f"s{k}", code) for n, code in enumerate(divisions) for k in range(5)
    ]
    schema = "code_commune string, siret string, code_naf_etab string"
    first_df, second_df = (
        cluster_communes_by_activity(make_df(spark, schema, r))
        for r in (rows, rows[::-1] * 2)
    )
    assert count_values(first_df) == count_values(second_df)
    assert sorted(count_values(first_df, "segment").values()) == [1, 1, 1, 40]
