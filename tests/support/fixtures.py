"""Pytest fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assaykit.operators.hot_keys import SMALL_GROUP_SETTING
from assaykit.session import build_session, temporary_settings
from tests.support.awkward_data import (
    INVOICES,
    write_edge_case_tables,
    write_empty_tables,
)

# Force small inputs through the code paths used for large ones, in a non-UTC session time zone.
LARGE_SCALE_SETTINGS = {
    SMALL_GROUP_SETTING: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
}
SETTINGS_BY_DATASET = {"sample": {}, "awkward": LARGE_SCALE_SETTINGS, "empty": {}}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once, since tasks are also retried on a cluster.
    session = build_session("assaykit-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def database(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the JDBC URL of an in-memory Derby database with ``INVOICES`` in table ``invoice``."""
    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    log_file = tmp_path_factory.mktemp("database") / "derby.log"
    java.lang.System.setProperty("derby.stream.error.file", str(log_file))
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    columns = "id BIGINT, payer INT, memo VARCHAR(40), due TIMESTAMP"
    statement.execute(f"CREATE TABLE invoice ({columns})")
    for row in INVOICES:
        statement.execute(
            f"INSERT INTO invoice VALUES ({', '.join(map(_sql_literal, row))})"
        )
    connection.close()
    return url


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return str(value) if isinstance(value, int) else f"'{value}'"


@pytest.fixture(params=SETTINGS_BY_DATASET)
def data_dir(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[str]:
    """Parametrize a test over each dataset directory, with its Spark settings applied."""
    with temporary_settings(spark, SETTINGS_BY_DATASET[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
