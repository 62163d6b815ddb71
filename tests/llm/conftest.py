import pytest

from tests.sessions import (
    LARGE_DATA_SETTINGS,
    NO_COALESCE_SETTINGS,
    new_isolated_session,
)


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that spreads even small inputs across tasks, with broadcasts disabled."""
    return new_isolated_session(
        spark,
        LARGE_DATA_SETTINGS
        | NO_COALESCE_SETTINGS
        | {"spark.sql.shuffle.partitions": "4"},
    )


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
