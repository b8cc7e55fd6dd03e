import os
from pathlib import Path

import pytest

from chartledger.session import get_spark_session
from chartledger.sources.store import Store
from tests.rough_tables import generate_dirty_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries a failed task once, to mimic cluster task retries."""
    session = get_spark_session(
        {"spark.master": "local[*, 2]", "spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def rough_files(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), generate_dirty_tables(seed=7))


@pytest.fixture
def rough_dir(spark, rough_files, as_on_a_cluster):
    """Provide dirty, skewed tables, with a time zone far from UTC and auto-broadcast disabled."""
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        yield rough_files


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins, so that joins shuffle and hot keys get salted."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
