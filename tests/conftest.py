from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reeltag.runtime import build_session, build_local_config
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a large UTC offset to expose results that depend on the session time zone.
    config = build_local_config("4g") | {
        "spark.sql.session.timeZone": "Pacific/Auckland"
    }
    config["spark.sql.shuffle.partitions"] = "8"
    session = build_session("tests", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of the small tables, shuffled together with edge-case rows for every rule."""
    return write_edge_case_tables(small_dir, str(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of tables that are all empty except for the genre vocabulary."""
    return write_empty_tables(small_dir, str(tmp_path_factory.mktemp("empty")))
