"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_tables
from tests.large_cluster import LARGE_CLUSTER_CONF
from trailmill.session import build_session, using_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Tests run thousands of tiny stages, which the JVM's optimising compiler only slows down.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m"
            " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to catch code that treats timezone-naive timestamps as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_huge(spark):
    with using_settings(spark, LARGE_CLUSTER_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_scale(request, spark):
    """Run a test against both the small-table and large-table code paths."""
    with using_settings(spark, LARGE_CLUSTER_CONF if request.param == "huge" else {}):
        yield
