"""Shared fixtures for the Spark session and the test dataset directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_rows import EDGE_CASE_ROWS, write_dataset
from tillhouse import build_session
from tillhouse.tables.namespace import Namespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def namespace(spark) -> Namespace:
    return Namespace.sandbox(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    return write_dataset(
        tmp_path_factory.mktemp("mixed"),
        data_root / "sf0.001",
        EDGE_CASE_ROWS,
        keep_sample=True,
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing an empty version of every table."""
    return write_dataset(tmp_path_factory.mktemp("empty"), data_root / "sf0.001", {})
