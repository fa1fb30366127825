"""Shared test fixtures: one local Spark session, the data folders and DuckDB views.

The folder holding the sf0.001, sf0.01 and sf0.1 test tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from comparing import data_root, duck_for
from tripstats.session import build_session

def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="tripstats-test-")
    session = build_session(
        "tripstats-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoint},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    return duck_for(small_dir)
