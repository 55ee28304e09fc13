"""Shared fixtures: the Spark session and the input table directories for query tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import local_session
from tokenloom.runtime import ship_package


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to test the queries on",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scratch_dir(
    spark: SparkSession,
    configure: Callable[[str, object], None],
    tmp_path_factory: pytest.TempPathFactory,
) -> Path:
    """Return an empty directory configured to hold one test's scratch tables."""
    ship_package(spark)
    checkpoint_dir = tmp_path_factory.mktemp("scratch")
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", checkpoint_dir)
    return checkpoint_dir


@pytest.fixture(scope="session")
def given_dir(request: pytest.FixtureRequest) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")


@pytest.fixture(scope="session")
def data_dir(given_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the input tables with the edge cases from ``odd_rows`` added."""
    output_dir = tmp_path_factory.mktemp("tables")
    odd_rows.write_tables_with_edge_cases(given_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(given_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the input models and empty versions of all other tables."""
    output_dir = tmp_path_factory.mktemp("empty-tables")
    odd_rows.write_empty_tables(given_dir, output_dir)
    return str(output_dir)
