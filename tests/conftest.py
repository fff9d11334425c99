"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from transitlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "8g"}
    session = build_session("local[4]", app_name="transitlake-tests", shuffle_partitions=8,
                            extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transitlake-tests-"))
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
