"""Shared fixtures: one local Spark session with its own scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from caclens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="caclens-test-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        "local[8]", app_name="caclens-tests", shuffle_partitions=8,
        extra_conf={
            "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
            "spark.checkpoint.dir": f"{scratch_dir}/checkpoints",
            "spark.driver.memory": "8g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
