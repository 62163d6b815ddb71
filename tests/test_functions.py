"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from hashlib import md5

from pyspark.sql import functions as F

from regsnap.functions import dates, keys, numbers, predicates, text
from regsnap.schemas import INT
from tests.made_up import make_df


def assert_evaluates_to(spark, schema_ddl: str, expression, cases: dict) -> None:
    """Assert that the expression maps each key of ``cases`` (a scalar or row tuple) to its value."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    results = [
        row[0] for row in make_df(spark, schema_ddl, rows).select(expression).collect()
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_clean_text_trims_only_spaces_and_nulls_placeholders(spark):
    cases = {" [ND] ": None, "": None, "   ": None, None: None, " x ": "x"}
    unchanged = {value: value for value in ("\t[ND]", " ", "[nd]", "[EFFACE]")}
    assert_evaluates_to(spark, "v string", text.clean_text("v"), cases | unchanged)


def test_in_clear_excludes_null_blank_and_redacted_values(spark):
    cases = {
        None: False,
        " ": False,
        " [ND]": False,
        "[EFFACE] ": False,
        "\t": True,
        "x": True,
    }
    assert_evaluates_to(spark, "v string", text.in_clear("v"), cases)


def test_parse_integer_is_strict(spark):
    valid = {" 07": 7, "+7": 7, "-0": 0, "2147483647": 2**31 - 1, "0" * 30 + "1": 1}
    invalid = dict.fromkeys(
        ["", "-", "7,0", "7.0", "7\n", "\t7", "1e1", "٧", "2147483648"]
    )
    assert_evaluates_to(
        spark, "v string", text.parse_integer(F.col("v"), INT), valid | invalid
    )


def test_parse_date_is_strict(spark):
    valid = {"2021-02-03": date(2021, 2, 3), "2024-02-29": date(2024, 2, 29)}
    invalid = dict.fromkeys(
        [None, "2021", "2021-02", "2021-2-3", "2021-02-30", "01/02/2021", "0000-01-01"]
        + [
            " 2021-02-03",
            "2021-02-3 ",
            "2021-02-03\n",
            "2021-02-03T00:00",
            "+2021-2-03",
        ]
    )
    assert_evaluates_to(spark, "v string", dates.parse_date("v"), valid | invalid)
    assert_evaluates_to(
        spark, "v date", dates.parse_date("v"), {date(2021, 2, 3): date(2021, 2, 3)}
    )


def test_epoch_micros_to_date_floors_and_nulls_out_of_range_values(spark):
    valid = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        4_133_980_799_999_999: date(2100, 12, 31),
    }
    invalid = dict.fromkeys([None, 4_133_980_800_000_000, 2**63 - 1, -(2**63)])
    assert_evaluates_to(
        spark, "v long", dates.epoch_micros_to_date("v"), valid | invalid
    )


def test_calendar_years_between_counts_year_boundaries(spark):
    cases = {
        date(2020, 12, 31): 1,
        date(2021, 12, 31): 0,
        date(2030, 1, 1): -9,
        None: None,
    }
    assert_evaluates_to(
        spark,
        "v date",
        dates.calendar_years_between(F.col("v"), date(2021, 1, 1)),
        cases,
    )


def test_timestamps_are_normalized_to_utc(spark):
    paris_time = datetime(2026, 7, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    elapsed_micros = dates.micros_between(
        dates.utc_timestamp_lit(paris_time), F.col("v")
    )
    start = paris_time.astimezone(UTC).replace(tzinfo=None)
    cases = {
        start: 0,
        start - timedelta(days=40_000, microseconds=1): -3_456_000_000_000_001,
    }
    assert_evaluates_to(spark, "v timestamp_ntz", elapsed_micros, cases)


def test_percent_rounds_half_up_exactly(spark):
    cases = {(1, 800): 0.13, (201, 20_000): 1.01, (1, 3): 33.33, (0, 0): None}
    cases[10**13, 4 * 10**13] = 25.0
    assert_evaluates_to(
        spark, "a long, b long", numbers.percent(F.col("a"), F.col("b")), cases
    )


def test_month_labels_and_indexes(spark):
    labels = {
        (2021, 1): "2021-01",
        (2021, 12): "2021-12",
        (0, 3): "0-03",
        (-5, 12): "-5-12",
    }
    round_trip = keys.month_label(*keys.split_month_index(keys.month_index()))
    assert_evaluates_to(spark, "annee int, mois int", keys.month_label(), labels)
    assert_evaluates_to(spark, "annee int, mois int", round_trip, labels)
    filter_cases = dict(zip(labels, [True, False, False, True], strict=True))
    assert_evaluates_to(
        spark, "annee int, mois int", keys.in_months(["2021-01", "-5-12"]), filter_cases
    )


def test_surrogate_key_format_is_backward_compatible(spark):
    hash_inputs = {
        ("é", " b"): "é- b",
        ("", "b"): "-b",
        (None, "b"): "_dbt_utils_surrogate_key_null_-b",
    }
    cases = {
        parts: md5(joined.encode()).hexdigest() for parts, joined in hash_inputs.items()
    }
    assert_evaluates_to(
        spark, "a string, b string", keys.surrogate_key(F.col("a"), F.col("b")), cases
    )


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    rows = [
        (*pair, *int_pair)
        for pair in string_pairs
        for int_pair in [(1, None), (None, 1), (0, 1)]
    ]
    df = make_df(spark, "a string, b string, c int, d int", rows * 2)
    for fields, expected_distinct in (
        (df.schema.fields, len(rows)),
        (df.schema.fields[2:], 3),
    ):
        assert (
            df.select(keys.row_digest(fields)).distinct().count() == expected_distinct
        )


def test_fingerprint_ignores_order_but_not_frequency(spark):
    files = ["ab", "ba", "aab", "abb", "aaab"]
    df = make_df(
        spark, "file string, v string", [(file, v) for file in files for v in file]
    )
    by_file = df.withColumn("digest", keys.row_digest([df.schema["v"]])).groupBy("file")
    fingerprints = {
        file: tuple(sums)
        for file, sums in by_file.agg(keys.aggregate_fingerprint("digest")).collect()
    }
    assert fingerprints["ab"] == fingerprints["ba"]
    assert len(set(fingerprints.values())) == 4


def test_is_valid_checks_siret_and_snapshot_month(spark):
    siret = "é" * 14
    valid = dict.fromkeys([(siret, 2026, 1), (siret, 0, 12), (" " * 14, 1899, 6)], True)
    invalid_months = [(1900, 1), (None, 1), (2026, 0), (2026, 13), (2026, None)]
    invalid = [(siret, *month) for month in invalid_months] + [
        (None, 2026, 1),
        (siret + " ", 2026, 1),
    ]
    is_valid = predicates.null_as_false(predicates.is_valid())
    cases = valid | dict.fromkeys(invalid, False)
    assert_evaluates_to(spark, "siret string, annee int, mois int", is_valid, cases)
