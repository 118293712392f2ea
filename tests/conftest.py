"""Fixtures shared by all tests."""

import os

import pytest

from farelane.session import build_session
from farelane.warehouse import Warehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, which do not benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """The smallest set of realistic input tables."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Realistic input tables with enough trips to train models."""
    return _sample_folder("sf0.01")


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Input tables with many nulls, ties, duplicates and non-finite numbers."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Input tables without any rows."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """An input directory, parametrized over the small, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse, with a space in its path to catch quoting mistakes."""
    return Warehouse(spark, str(tmp_path / "ware house"))
