"""Fixtures shared by all tests: one Spark session and the sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adtally.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SLICE_SETTING
from adtally.session import build_session
from tests.support.sessions import session_with
from tests.support.tables import generate_messy_rows, write_tables


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "adtally-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scaled_spark(spark: SparkSession) -> SparkSession:
    """A session that forces large-scale query plans: no broadcast joins, salted hot keys, no partition coalescing."""
    large_scale_conf = {
        BROADCAST_BYTES_SETTING: "-1",
        ROWS_PER_SLICE_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.shuffle.partitions": "4",
    }
    return session_with(spark, large_scale_conf)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Skewed tables with low-cardinality keys and many nulls and duplicates.

    One campaign and one app account for a third of the rows.
    """
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_rows(seed=11))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
