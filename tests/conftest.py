"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricewright.runtime import (
    BROADCAST_BYTES_SETTING,
    TASK_ROWS_SETTING,
    build_session,
)
from pricewright.sources.folders import Folder
from tests import hard_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving, to catch results that depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Create a session with size thresholds low enough that small inputs exercise the large-input code paths."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "20")
    session.conf.set(BROADCAST_BYTES_SETTING, "200")
    return session


@pytest.fixture(params=["spark", "crowded"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-input and large-input code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return hard_tables.write_edge_case_tables(
        small_tables, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def flat_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return hard_tables.write_constant_tables(
        small_tables, tmp_path_factory.mktemp("flat")
    )


@pytest.fixture(scope="session")
def empty_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return hard_tables.write_empty_tables(
        small_tables, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))
