"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventlens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="eventlens-test-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.eventlens.output.dir": out, "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
