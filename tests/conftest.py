"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    folder = os.path.join(data_dir(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


@pytest.fixture(scope="session")
def spark():
    # Scratch and checkpoint data of this test run go to a fresh folder.
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return tables("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables("odd")
