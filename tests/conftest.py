"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from fleetwake.settings import (
    BROADCAST_LIMIT_BYTES,
    ROWS_PER_SALT_BUCKET,
    SLICE_SECONDS,
)
from fleetwake.streaming.runner import ROCKSDB_STATE
from tests import awkward_fleet, building

# No test runs long enough to benefit from the JVM's optimizing JIT compiler.
SHORT_LIVED_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    # A half-hour offset and a DST transition within the data expose any time zone dependence.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_LIVED_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session that forces small tables through the code paths used at cluster scale."""
    session = spark.newSession()
    thresholds = {
        BROADCAST_LIMIT_BYTES.name: -1,
        ROWS_PER_SALT_BUCKET.name: 25,
        SLICE_SECONDS.name: 10,
    }
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    for name, value in {**thresholds, **no_broadcast_conf, **ROCKSDB_STATE}.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def fleet_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_fleet_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return building.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return building.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
