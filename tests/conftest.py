"""Shared fixtures: a local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = str(Path(__file__).resolve().parents[1])
TESTS = str(Path(__file__).resolve().parent)
for p in (REPO, TESTS):
    if p not in sys.path:
        sys.path.insert(0, p)
# Python workers import the package too (the CSV header reader runs on executors).
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, TESTS, os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from feedwright.session import build_session

    session = build_session(
        "local[4]",
        app_name="feedwright-tests",
        conf={
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.executorEnv.PYTHONPATH": os.environ["PYTHONPATH"],
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    from feedwright.session import shared_storage_root

    if not shared_storage_root(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    import uuid

    from feedwright.session import shared_storage_root

    return f"{shared_storage_root(spark).rstrip('/')}/tests-{uuid.uuid4().hex[:12]}"
