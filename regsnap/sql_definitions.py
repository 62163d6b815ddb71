"""Reference implementations of the jobs in plain DuckDB SQL.

Each SQL file is named after its job and stored next to it. It shares no code with the job, so
running both on the same tables cross-checks their results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_ROWS = Path(__file__).with_name("common_rows.sql")


def with_common_rows(query: str) -> str:
    """Wrap the query so it can use the CTEs in ``common_rows.sql``, such as ``valid_rows``."""
    return f"{_COMMON_ROWS.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference DuckDB query, or None if the job has no SQL equivalent.

    The query reads from views named after the tables.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_common_rows(path.read_text("utf-8")) if path.exists() else None
