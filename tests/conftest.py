"""Shared fixtures: a local Spark session, a fresh warehouse per test, and the test data directories."""

import pytest

from featureworks.session import build_session, using_settings
from featureworks.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Each query runs on several datasets, so cache the generated code to avoid recompiling it.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("featureworks tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
