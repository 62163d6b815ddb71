import os
from pathlib import Path
from threading import Event, Thread

import pytest

from regsnap.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.sessions import start_session

pytest.register_assert_rewrite("tests.comparison", "tests.stops")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    data_dirs = {
        "sample": data_root / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return str(data_dirs[request.param])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output at increasing intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        interval = 0.3
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.15

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
