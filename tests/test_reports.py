"""Tests for reports, using small inputs and hand-computed expected results."""

from collections import Counter
from datetime import date

from regsnap.plans.analytics.communes import build_geography_rollup
from regsnap.plans.ingestion.audits import find_future_months
from regsnap.plans.ingestion.loading import conform_deliveries
from regsnap.plans.models.staging import build_staging
from regsnap.plans.profiling.identifiers import find_commune_name_variants
from tests.made_up import make_df, make_raw_df, raw_row, count_values


def test_future_months_include_only_valid_rows_sorting_after_current_month(spark):
    months = [
        ("2026", 8),
        ("2026", 9),
        ("2206", 1),
        ("2206", 1),
        ("999", 1),
        ("2206", 13),
        ("x", 1),
    ]
    rows = [(7, row_no, "0" * 14, *month) for row_no, month in enumerate(months)]
    schema = "file_id long, row_no long, siret string, annee string, mois int"
    conformed_df = conform_deliveries(
        {"text": make_df(spark, schema, [*rows, (7, 9, "0", "2300", 1)])}
    )
    assert count_values(find_future_months(conformed_df, date(2026, 8, 5))) == Counter(
        [
            ("text", 7, "2026-09", 1, 1),
            ("text", 7, "2206-01", 2, 2),
            ("text", 7, "999-01", 1, 4),
        ]
    )


def test_commune_name_variants_are_reported_with_most_frequent_name(spark):
    names = {
        "1": ["BOURG", " BOURG ", "Bourg", "[ND]"],
        "2": ["B", "A"],
        "3": "CC",
        None: "XY",
    }
    rows = [
        raw_row(code_commune=code, commune=name)
        for code in names
        for name in names[code]
    ]
    variants_df = find_commune_name_variants(build_staging(make_raw_df(spark, rows)))
    assert count_values(variants_df) == Counter(
        [("1", "Bourg", 1, "BOURG", 2), ("2", "B", 1, "A", 1)]
    )


def test_rollup_counts_establishment_in_two_communes_once_at_higher_levels(spark):
    rows = [
        raw_row(code_commune="a"),
        raw_row(code_commune="b", caractere_employeur="Oui"),
    ]
    rows += [
        raw_row(branch=2, code_commune="a"),
        raw_row(2, siren=None, code_commune="b"),
    ]
    rollup_df = build_geography_rollup(build_staging(make_raw_df(spark, rows)))
    expected = [("commune", "a", 2, 0, 1), ("commune", "b", 2, 1, 1)]
    expected += [(level, None, 3, 1, 1) for level in ("departement", "region", "all")]
    columns = "geo_level", "code_commune", "establishments", "employers", "legal_units"
    assert count_values(rollup_df, *columns) == Counter(expected)
