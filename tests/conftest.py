"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from advancebook.session import build_session
from tests.awkward import awkward_portfolio
from tests.support import settings, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # On a local disk, listing partitions on the driver is faster than launching a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g",
            "spark.log.level": "FATAL",
        },
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to exercise shuffle joins and skew handling."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def fixed_partitions(spark):
    """Disable adaptive coalescing of small shuffle partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward_portfolio())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
