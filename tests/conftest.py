"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lotflow.session import MAX_GROUP_ROWS_KEY, build_session
from tests.comparison import SqlResults
from tests.samples import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def limit_groups(spark: SparkSession) -> Iterator[Callable[[int | None], None]]:
    """Yield a function that lowers the row threshold for large groups; passing None keeps the default."""
    yield lambda max_rows: max_rows and spark.conf.set(MAX_GROUP_ROWS_KEY, max_rows)
    spark.conf.unset(MAX_GROUP_ROWS_KEY)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def small_sql(small_dir: str) -> SqlResults:
    return SqlResults(small_dir)


@pytest.fixture(scope="session")
def medium_sql(medium_dir: str) -> SqlResults:
    return SqlResults(medium_dir)


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir: str) -> SqlResults:
    return SqlResults(awkward_dir)
