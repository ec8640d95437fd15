"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sessions import planned_as_large, settings
from tests.tables import make_edge_case_relations, write_tables


def sample_tables_path(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST transitions, which must not affect TIMESTAMP_NTZ values.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_relations()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes tables from dict rows; omitted columns are null and omitted tables empty."""
    return lambda **relations: write_tables(
        tmp_path_factory.mktemp("tables"), **relations
    )


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet and contains characters that need URI escaping."""
    return str(tmp_path / "out put+1")


@pytest.fixture
def as_if_large(spark):
    with planned_as_large(spark):
        yield


@pytest.fixture
def small_buckets(monkeypatch):
    """Lower the size thresholds so that a table layer of a few kilobytes counts as large."""
    monkeypatch.setattr("fieldledger.sinks.tables.BUCKET_BYTES", 1500)
    monkeypatch.setattr("fieldledger.sinks.tables.MIN_PARTITION_BYTES", 100)


@pytest.fixture
def uncoalesced(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
