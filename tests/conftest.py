"""Shared Spark session and data lake fixtures."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tenderlake.session import build_session
from tenderlake.settings import Settings
from tests.deliveries import make_edge_case_drops, read_drop_files, write_drops
from tests.lakes import make_edge_case_tables, read_lake, write_lake

# Query plan events are by far the largest, and no test reads them from the event log.
_UNLOGGED_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """The shared Spark session. Its time zone is deliberately not UTC, since results must not depend on it."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.excludedPatterns": ",".join(_UNLOGGED_EVENTS),
        "spark.eventLog.rolling.enabled": "false",
        # Vectored reads are not counted in the tasks' bytes-read metrics.
        "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
        "spark.log.level": "FATAL",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    return build_session("local[4]", options)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample lakes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_lake(data_dir, tmp_path_factory) -> str:
    """The smallest sample lake, extended with edge-case rows and files."""
    sample_dir = str(data_dir / "sf0.001")
    folder = tmp_path_factory.mktemp("odd lake")
    sample_tables = read_lake(sample_dir)
    edge_case_tables = make_edge_case_tables(seed=1)
    write_drops(folder, read_drop_files(sample_dir) | make_edge_case_drops())
    return write_lake(
        folder,
        **{
            table: sample_tables[table] + edge_case_tables[table]
            for table in sample_tables
        },
    )


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_drops(folder, {})
    return write_lake(folder)


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Settings with isolated directories and a unique database for each test."""
    folders = {
        f"{name}_dir": str(tmp_path / f"my {name}")
        for name in ("input", "lake", "marts", "warehouse")
    }
    return Settings(**folders, database=f"test_{uuid.uuid4().hex}", retry_delay=0)
