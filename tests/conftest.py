"""Fixtures shared by all tests."""

import os

import pytest

from citeweave import session
from tests import awkward_tables
from tests.support import TINY_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose accidental dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
    }
    return session.build_session("citeweave tests", "local[*]", settings)


@pytest.fixture
def tiny_limits(spark):
    with session.temporary_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, malformed records and hot keys."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})
