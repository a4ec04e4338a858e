"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables
from wattloom.sources.tables import DataFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST gap in the test data, exposing any dependence on that time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated dataset with fifteen houses."""
    return _get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a generated dataset large enough for model tests."""
    return _get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> DataFolder:
    return DataFolder(spark, awkward_dir)


def _get_generated_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
