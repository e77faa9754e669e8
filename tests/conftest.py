"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from houselights.plans.warehouse import Warehouse
from houselights.session import build_session
from houselights.sources.raw import Sources
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with daylight saving, and Spark's default union partitioning to verify that no
    # result depends on the recommended settings.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.unionOutputPartitioning": "true",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small raw tables with edge cases: nulls, ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def large_table_plans(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to get the query plans used for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    """Return a factory that builds sources from rows given per raw table. Omitted tables are empty."""
    return lambda **tables: Sources(
        spark, write_tables(tmp_path_factory.mktemp("raw"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
