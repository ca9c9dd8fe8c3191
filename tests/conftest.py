"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from pitchside.session import WAREHOUSE_CONF, build_session

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitchside-test-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        WAREHOUSE_CONF: f"{scratch}/warehouse",
        "spark.sql.warehouse.dir": f"{scratch}/sql-warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
