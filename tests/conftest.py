"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set in the environment.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf

from reelhouse.session import build_session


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
def spark():
    # Without a cluster a fresh local folder serves, unless one is named; it cannot be set later.
    named = SparkConf().get("spark.checkpoint.dir", None)
    checkpoints = {} if named else {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="reelhouse-ckpt-")}
    session = build_session("local[4]", app_name="reelhouse-tests", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}, **checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for files a test writes."""
    from reelhouse.session import new_work_dir

    return new_work_dir(spark, "test")
