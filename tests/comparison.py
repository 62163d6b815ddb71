"""Helpers for comparing a job's result against its SQL definition run in DuckDB."""

import math
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from regsnap.sql_definitions import sql_definition
from tests.query_plans import explain_plan

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the result has the same columns, types and rows as the query, in any row order."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(data_type)] for data_type in relation.types]
        assert result.dtypes == list(zip(relation.columns, expected_types, strict=True))
        expected = _sort_rows(relation.fetchall())
    found = _sort_rows(zip(*result.toArrow().to_pydict().values(), strict=True))
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected, strict=True):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, data_dir: str | Path
) -> None:
    """Assert that the job matches its SQL definition.

    Its plan must also be free of Cartesian products, nested loop joins and Python UDFs.
    """
    result = job(spark, str(data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", explain_plan(result)
    )
    assert_matches_sql(result, sql_definition(job), data_dir)
