"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starwright.session import build_session, session_settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Use a zone with daylight saving time to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Hadoop spawns a process for every local file it creates, so skip _SUCCESS markers and checksum files.
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables with hot keys, nulls and edge-case values injected."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_edge_case_tables(data_dir / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write_empty_tables(data_dir / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return an unused output path. It contains a space to exercise URI encoding."""
    return str(tmp_path / "job output")
