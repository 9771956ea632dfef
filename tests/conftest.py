"""Shared fixtures: one local Spark session and the table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from dialbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    from pyspark.sql import SparkSession
    if SparkSession.getActiveSession() is None:
        probe = build_session("local[8]", shuffle_partitions=8)
        if not probe.conf.get("spark.checkpoint.dir", None):
            folder = tempfile.mkdtemp(prefix="dialbook-ckpt-", dir="/tmp")
            probe.sparkContext.setCheckpointDir(folder)
        session = probe
    else:
        session = build_session("local[8]", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
