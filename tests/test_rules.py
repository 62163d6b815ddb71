"""Tests for declarative data quality rules."""

import pytest

from regsnap.operators import rules
from regsnap.operators.rules import ERROR, FAIL, PASS, WARN, RuleResult, Rule
from tests.made_up import make_df, count_values


@pytest.fixture
def rows(spark):
    values = [
        ("a", 1),
        ("a", 1),
        ("a", 13),
        ("A", 13),
        ("bb", 0),
        (None, None),
        (None, None),
    ]
    return make_df(spark, "code string, month int", values)


def test_failure_count_and_status_by_rule_kind(rows):
    expected = {
        rules.not_null("code"): (2, FAIL),
        rules.not_null("CODE", severity=WARN): (2, WARN),
        rules.not_null("code", mostly=0.7): (2, PASS),
        rules.unique("code"): (1, FAIL),
        rules.unique("month"): (2, FAIL),
        rules.unique("code", "month"): (1, FAIL),
        rules.accepted_values("code", ["bb"]): (2, FAIL),
        rules.accepted_values("month", [0, 1, 13]): (0, PASS),
        rules.length("code", 1): (1, FAIL),
        rules.between("month", 1, 12): (3, FAIL),
        rules.between("month", None, 13): (0, PASS),
        rules.row_count(7, 7): (0, PASS),
        rules.row_count(8, None): (1, FAIL),
        rules.between("code", 1, 2): (None, ERROR),
        rules.not_null("absent"): (None, ERROR),
        Rule("fresh", ("code",)): (None, ERROR),
    }
    results = rules.run_rules(rows, list(expected))
    assert {
        result.rule: (result.failures, result.status) for result in results
    } == expected
    assert {result.rows_tested for result in results} == {7}


@pytest.mark.parametrize(("filled", "status"), [(391_254, PASS), (391_253, FAIL)])
def test_non_null_ratio_is_not_rounded(filled, status):
    total = 1_565_014
    assert (
        RuleResult(rules.not_null("code", mostly=0.25), total, total - filled).status
        == status
    )


def test_failing_rows_are_returned_once_per_violated_rule(rows):
    failing_df = rules.get_failing_rows(
        rows, [rules.length("code", 1), rules.between("month", 1, 12)]
    )
    assert count_values(failing_df, "kind", "bad_value", "code") == {
        ("length", "bb", "bb"): 1,
        ("between", "0", "bb"): 1,
        ("between", "13", "a"): 1,
        ("between", "13", "A"): 1,
    }


def test_get_failing_rows_rejects_table_level_rules(rows):
    with pytest.raises(ValueError, match="single rows"):
        rules.get_failing_rows(rows, [rules.unique("code")])
