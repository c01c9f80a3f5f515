import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airstrata.operators import keyed
from airstrata.session import build_session, session_settings
from airstrata.sources.snapshot import Snapshot
from airstrata.sources.warehouse import Warehouse

# The tests run thousands of tiny jobs, so tune the JVM and file system for low startup overhead.
FAST_STARTUP_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session set to UTC+05:45 to expose any dependence on the session time zone."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", {**FAST_STARTUP_SETTINGS, **settings})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshot(spark: SparkSession) -> Snapshot:
    return Snapshot(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def large_snapshot(spark: SparkSession) -> Snapshot:
    return Snapshot(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force many shuffle partitions and disable broadcast joins, so small inputs are processed as they are at scale."""
    monkeypatch.setattr(keyed, "BROADCAST_ROW_LIMIT", 0)
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
