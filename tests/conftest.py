"""Shared Spark session and data folders for the tests.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linewise-tests-"))
    session.conf.set("linewise.clock", "2026-01-20T00:00:00")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="linewise-test-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
