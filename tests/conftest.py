"""Shared fixtures: one local Spark session and the folders of input tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and ``odd``, a
small set with NULLs and repeated rows and keys) comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from orderwell.session import build_session

    session = build_session("local[8]", app_name="orderwell-tests", shuffle_partitions=8,
                            **{"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch(spark):
    from orderwell.session import fresh_dir

    return fresh_dir(spark, "test")
