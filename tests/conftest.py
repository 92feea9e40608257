"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from paxlens.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "paxlens-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Small inputs must still span multiple partitions and batches, as large ones do.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
            # A large UTC offset exposes date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # The suite runs thousands of tiny jobs, so tune for startup time over peak throughput.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest supplied dataset."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a supplied dataset with more rows than any sample or sketch holds."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small synthetic tables with edge cases: nulls, ties, outliers and unusual text."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
