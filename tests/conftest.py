import os
from pathlib import Path

import pytest

from tests.support.history import write_tables_with_history
from tests.support.tables import write_tables
from tests.support.tangled import generate_random_tables
from unitledger import Tables, Workspace
from unitledger.session import start_session


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks once, to mimic task retries on a cluster."""
    session = start_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def history_dir(tangled_dir, tmp_path_factory) -> str:
    return write_tables_with_history(tmp_path_factory.mktemp("history"), tangled_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    """Return a Workspace factory that reopens the same store on each call, simulating a job restart."""
    return lambda data_dir, store="store": Workspace(
        Tables.load(spark, data_dir), str(tmp_path / store)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
