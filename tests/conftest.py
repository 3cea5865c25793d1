"""Shared fixtures for Spark sessions and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratingflow.operators.joins import TILE_ROWS_SETTING
from ratingflow.operators.packing import PACKED_ROWS_SETTING
from ratingflow.session import build_session
from ratingflow.sources.stored import BUCKET_ROWS_SETTING


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with a large UTC offset and skew thresholds so low that a few dozen rows count as a hot key."""
    session = spark.newSession()
    session.conf.set(PACKED_ROWS_SETTING, "16")
    session.conf.set(TILE_ROWS_SETTING, "50")
    session.conf.set(BUCKET_ROWS_SETTING, "200")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
