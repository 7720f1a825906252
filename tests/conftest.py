"""Shared fixtures: a local Spark session and the smallest dataset."""

from __future__ import annotations

import tempfile

import pytest
from graphloom_testing import dataset
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="graphloom-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("graphloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest dataset, used by most comparisons."""
    return dataset("sf0.001")
