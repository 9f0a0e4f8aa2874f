from __future__ import annotations

import os

import pytest

from vaultloom import Warehouse, get_session
from vaultloom.operators.skew import HOT_KEY_ROWS_SETTING

pytest.register_assert_rewrite("tests.expected_rows", "tests.brute_force")

SHORT_LIVED_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_LIVED_JVM_OPTIONS),
            # Keep parallelism low: task overhead dominates on small test inputs.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot-key threshold to three rows so that small inputs exercise skew handling."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "3")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)
