"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from trailweave import settings
from trailweave.session import create_session

pytest.register_assert_rewrite("tests.support")

# The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny stages.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with low thresholds so small inputs exercise the large-scale code paths."""
    session = spark.newSession()
    conf_overrides = {
        settings.BLOCK_ROWS.key: 40,
        settings.BROADCAST_BYTES.key: 0,
        settings.PAIRS_PER_KEY.key: 9,
        settings.PARTITION_BYTES.key: 20_000,
        settings.COMPILED_RULES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.shuffle.partitions": 3,
    }
    for key, value in conf_overrides.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample maps sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
