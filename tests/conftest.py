"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and odd, a small
copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from triplake.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="triplake-tests-")
    session = build_session("local[4]", app_name="triplake-tests", shuffle_partitions=4, checkpoint_dir=work, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def any_dir(request) -> str:
    path = os.path.join(data_dir(), request.param)
    if not os.path.exists(os.path.join(path, "trip_messages.parquet")):
        pytest.skip(f"no trip_messages in {path}")
    return path


def read_messages_py(folder: str, name: str = "trip_messages") -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
