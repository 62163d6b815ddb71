"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

from regsnap.plans.profiling import jobs, sketches
from regsnap.schemas import SOURCE_COLUMNS
from regsnap.sql_definitions import with_common_rows
from tests.comparison import fetch_rows
from tests.made_up import count_values


def fetch_grouped_values(sql: str, data_dir: str) -> dict[tuple, list]:
    """Run the query and group the values of its last column by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in fetch_rows(with_common_rows(sql), data_dir):
        groups[tuple(key)].append(value)
    return groups


def assert_approx_distinct_count(estimate: int, values) -> None:
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= 0.03 * exact


def test_distinct_establishments(spark, data_dir):
    sql = "SELECT code_commune, unnest([partition_annee_mois, 'all']), [siret, siren]"
    groups = fetch_grouped_values(f"{sql} FROM valid_rows", data_dir)
    rows = jobs.approx_distinct_establishments(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        sirets, sirens = zip(*groups[row.code_commune, row.snapshot], strict=True)
        assert row.row_count == len(sirets)
        assert_approx_distinct_count(row.establishments, sirets)
        assert_approx_distinct_count(row.legal_units, sirens)


def test_age_quantiles(spark, data_dir):
    sql = "SELECT clean.category, annee, mois, DATE '2026-08-05' - created_on"
    groups = fetch_grouped_values(
        f"{sql} FROM active_rows WHERE created_on IS NOT NULL", data_dir
    )
    rows = jobs.approx_age_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        ages = groups[row.categorie_entreprise, row.annee, row.mois]
        assert row.row_count == len(ages)
        for quantile, estimate in {
            0.25: row.p25_days,
            0.5: row.p50_days,
            0.9: row.p90_days,
        }.items():
            assert estimate in ages
            assert sum(age < estimate for age in ages) <= (quantile + 0.005) * len(ages)
            assert sum(age <= estimate for age in ages) >= (quantile - 0.005) * len(
                ages
            )


def test_column_cardinality(spark, data_dir):
    values_by_column = fetch_grouped_values(
        "SELECT column_name, value FROM cells WHERE value IS NOT NULL", data_dir
    )
    rows = jobs.approx_column_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(SOURCE_COLUMNS)
    for name, non_null_count, min_length, max_length, estimate in rows:
        lengths = [len(value) for value in values_by_column[name,]]
        assert non_null_count == len(lengths)
        assert (min_length, max_length) == (
            min(lengths, default=None),
            max(lengths, default=None),
        )
        assert_approx_distinct_count(estimate, values_by_column[name,])


def assert_frequent_items(result_df, counts: Counter, total_rows: int) -> None:
    estimates = {(name, value): count for name, value, count in result_df.collect()}
    assert {item for item, count in counts.items() if count * 100 >= total_rows} <= set(
        estimates
    )
    for item, estimate in estimates.items():
        assert estimate * 100 >= total_rows
        assert 0 <= estimate - counts[item] <= total_rows / 1_000


def test_frequent_values(spark, data_dir):
    cells = fetch_rows(
        with_common_rows("SELECT column_name, value FROM cells"), data_dir
    )
    counts = Counter(cell for cell in cells if cell[1] is not None)
    result_df = jobs.approx_frequent_values(spark, data_dir)
    assert_frequent_items(result_df, counts, len(cells) // len(SOURCE_COLUMNS))


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 66 = 1 THEN 'just' ELSE string(id) END AS v"
    df = spark.range(150_000, numPartitions=5).selectExpr(expr)
    counts = Counter({("v", value): count for value, count in count_values(df).items()})
    assert_frequent_items(sketches.find_frequent_values(df, ["v"]), counts, 150_000)
    assert_approx_distinct_count(
        sketches.estimate_column_cardinality(df, ["v"]).first().distinct_values, counts
    )
