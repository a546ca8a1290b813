"""Shared fixtures: one local Spark session and the test tables in DuckDB."""

from __future__ import annotations

import tempfile

import pytest
from table_checks import data_dir, duck_connection

from welfarecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="welfarecast-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            checkpoint_dir=folder,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_connection(data_dir("sf0.01"))
