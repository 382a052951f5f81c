"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from pedalpulse.session import build_session
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession, set to a non-UTC zone to catch time-zone-dependent results."""
    session = build_session(
        "pedalpulse-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_data():
    """Return the root directory of the provided datasets, read from ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_sets(given_data, tmp_path_factory):
    """Map dataset names to directories: two provided datasets, edge cases and empty tables."""
    return {
        "sf0.001": str(given_data / "sf0.001"),
        "sf0.01": str(given_data / "sf0.01"),
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def feed(tmp_path):
    """Create an empty directory for incoming files."""
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def output(tmp_path):
    """Return a job output path that does not exist yet."""
    return tmp_path / "output"
