"""Shared fixtures: one small local Spark session and the folder of sample tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mailsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder that holds sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(minutes: float) -> dt.datetime:
    """A zone-less timestamp ``minutes`` after a fixed start."""
    return dt.datetime(2020, 1, 1) + dt.timedelta(minutes=minutes)


MESSAGE_SCHEMA = "email_id long, sender string, receiver string, utc_date timestamp_ntz, label int"


@pytest.fixture
def small_messages(spark):
    """Hand-made messages: a hot sender, ties on time, a single-use sender and a self-loop."""
    rows = [
        (1, "hot@a.example", "x@b.example", ts(0), 1),
        (2, "hot@a.example", "y@b.example", ts(0), 1),  # tie on time, broken by email_id
        (3, "one@c.example", "hot@a.example", ts(1), 0),
        (4, "hot@a.example", "x@b.example", ts(2), 0),
        (5, "x@b.example", "hot@a.example", ts(3), 0),
        (6, "hot@a.example", "hot@a.example", ts(3), 1),  # self-loop
        (7, "y@b.example", "x@b.example", ts(10), 0),
        (8, "hot@a.example", "z@d.example", ts(11), 1),
        (9, "x@b.example", "y@b.example", ts(11), 1),
        (10, "z@d.example", "hot@a.example", ts(30), 0),
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
