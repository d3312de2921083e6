"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from routeloom.session import get_local_session
from tests.inputs import arrow_table, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        os.cpu_count(),
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # Use an unusual UTC offset because results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory) -> str:
    """Copy the medium dataset, injecting nulls, duplicate rows and duplicate keys."""
    return write_dirty_copy(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame from dictionaries, with defaults for missing fields."""
    return lambda name, *rows: spark.createDataFrame(arrow_table(name, rows))
