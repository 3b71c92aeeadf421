"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridegrid.plans.joins import BROADCAST_LIMIT_KEY
from ridegrid.session import build_session, overriding
from tests.building import write_tables
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.codegen.fallback": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ridegrid tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sf0.001 tables with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("tables"), data_root / "sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    thresholds = {
        BROADCAST_LIMIT_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, thresholds):
        yield
