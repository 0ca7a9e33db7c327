"""Shared fixtures: one local Spark session in UTC, the test table folders and a DuckDB checker."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders, from ``TEST_DATA_DIR``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("seatile-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.local.dir", str(scratch / "local"))
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return str(data_root() / "odd")
