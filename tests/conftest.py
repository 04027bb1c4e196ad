"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="geotrends-tests-")
    session = (SparkSession.builder.master("local[8]").appName("geotrends-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def sf001():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_folder("sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="geotrends-case-")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")
