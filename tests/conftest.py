"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stockflow.session import build_session, shared_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stockflow-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="stockflow-warehouse-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    # A shared folder for checkpoints, set only when the environment names none.
    if not shared_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return scale_dir("sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return scale_dir("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stockflow-test-")
