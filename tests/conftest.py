"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import write_tables

# The tests run many tiny plans, for which the JVM's optimising compiler only adds overhead.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a non-UTC time zone, since no result may depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleetpulse-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def generated_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """Return the path of the generated tables with nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
