"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from mealgrid.operators.skew import MAX_BROADCAST_ROWS_SETTING, ROWS_PER_TASK_SETTING
from mealgrid.session import build_session
from tests.builders import DataFolder
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that treats nearly every key as skewed, disables broadcast joins and uses a DST time zone."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "2")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to realistic sample tables for about thirty sites."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Create small tables with ties, nulls, duplicates and unmatched rows, each split across three files."""
    folder = DataFolder(tmp_path_factory.mktemp("messy"))
    tables = generate_messy_tables(seed=7)
    for part in range(3):
        folder.add(**{name: rows[part::3] for name, rows in tables.items()})
    return folder.path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory in which all tables except the layouts are empty."""
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(
    params=[("spark", "sample_dir"), ("strained_spark", "messy_dir")],
    ids=["sample", "strained"],
)
def setting(request):
    """Return ``(session, data_dir)``: sample data for the default code paths, then messy data for skew handling."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture
def data(tmp_path):
    """Return a ``DataFolder`` for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    """Return the path to an output directory that does not exist yet."""
    return tmp_path / "out"
