"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from callsheet.functions.skew import HOT_GROUP_ROWS_SETTING
from callsheet.session import build_session
from tests import made_up
from tests.compare import rows
from tests.jobs import SCENARIO_FIXTURES
from tests.messy_data import write_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces skew handling and shuffle joins on small tables, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("example"), **made_up.EXAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given table rows to a new data directory."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


def _is_job_test(item: pytest.Item) -> bool:
    return "job_rows" in item.fixturenames


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_is_job_test)


@pytest.fixture
def tables_dir(request: pytest.FixtureRequest, tables: str) -> str:
    return request.getfixturevalue(SCENARIO_FIXTURES[tables][1])
