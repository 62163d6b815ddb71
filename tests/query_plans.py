"""Helpers for inspecting physical query plans."""

from pyspark.sql import DataFrame


def explain_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def plan_lines(df: DataFrame, prefix: str) -> str:
    """Return the plan lines that start with a prefix such as ``PushedFilters``."""
    return "\n".join(
        line for line in explain_plan(df).splitlines() if line.startswith(prefix)
    )
