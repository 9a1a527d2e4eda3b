"""Shared fixtures: one local Spark session for all tests, and the folder of test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from liftlens.session import configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("liftlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]
