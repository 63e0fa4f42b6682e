"""Shared fixtures: one local Spark session and a fresh storage folder per test."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from churnlens.session import build_session, storage_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "churnlens-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "4"})
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def store_root(spark):
    """A folder below the session's storage root that no other test uses."""
    return f"{storage_root(spark)}/churnlens-tests/{uuid.uuid4().hex}"
