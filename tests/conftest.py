"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tallyhouse.runtime import settings
from tallyhouse.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.helpers")

# Test inputs are too small to benefit from the optimising JIT compiler or a concurrent GC.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session that simulates large data with no broadcasts and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set(settings.BROADCAST_BYTES_KEY, "0")
    session.conf.set(settings.HOT_KEY_ROWS_KEY, "3")
    return session


@pytest.fixture
def wide_spark(spark):
    """Return a session that does not coalesce shuffle partitions, so tests can measure skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(settings.BROADCAST_BYTES_KEY, "0")
    session.conf.set(settings.HOT_KEY_ROWS_KEY, "1000")
    return session


def get_sample_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_data():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_data():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_tables.write_extracts(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return odd_tables.write_extracts(tmp_path_factory.mktemp("empty"), {})
