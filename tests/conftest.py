"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from rollbook import build_session
from rollbook.storage import CHECKPOINT_SETTING
from tests.messy import generate_messy_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        4, {"spark.sql.warehouse.dir": str(warehouse_dir)}, memory="4g"
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the folder containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Write small source tables with nulls, ties, duplicates and edge-case strings."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write all source tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_values = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
