"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, session_settings, write_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to catch code that applies the session time zone to TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("tallyhouse-tests", "local[*]", settings)


@pytest.fixture
def as_if_huge(spark):
    """Force small tables through the large-table code paths."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def either_scale(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_bank(tmp_path_factory.mktemp("empty"))
