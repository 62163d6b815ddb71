"""Check row numbering and consecutive runs across partitions against a pure Python reference."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from regsnap.operators.ordering import with_row_numbers, collapse_consecutive_runs
from tests.made_up import make_df, count_values
from tests.sessions import NO_COALESCE_SETTINGS, new_isolated_session


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a session with coalescing disabled, so even small inputs span many partitions."""
    return new_isolated_session(spark, NO_COALESCE_SETTINGS)


@pytest.mark.parametrize("count", [0, 3, 200])
def test_rows_are_numbered_without_gaps(sliced, count):
    values = Random(count).sample(range(1_000), count)
    df = make_df(sliced, "v int", [(value,) for value in values])
    numbered_df = with_row_numbers(df, [F.desc("v")], "no", start=2**40)
    assert count_values(numbered_df, "no", "v") == Counter(
        enumerate(sorted(values, reverse=True), 2**40)
    )


@pytest.mark.parametrize("values", [["a"], ["a", "b", None], ["a"] * 30 + [None]])
def test_consecutive_runs_are_merged_across_partitions(sliced, values):
    rng = Random(len(values))
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.choice(values))
        for n in range(300)
    ]

    expected = Counter()
    for key in {row[0] for row in rows}:
        runs = [
            list(run)
            for _, run in groupby((r for r in rows if r[0] == key), lambda r: r[2])
        ]
        for run_number, run in enumerate(runs, start=1):
            expected[
                key,
                run_number,
                run[0][2],
                run_number == len(runs),
                run[0][1],
                run[-1][1],
            ] += 1

    aggregations = {"first": ("min", "at"), "last": ("max", "at")}
    history_df = make_df(sliced, "key string, at int, v string", rows)
    assert (
        count_values(
            collapse_consecutive_runs(history_df, ["key"], ["at"], "v", aggregations)
        )
        == expected
    )
