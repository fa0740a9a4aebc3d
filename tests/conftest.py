"""Shared fixtures: one local session and scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from basketrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketrank-test-")
    session = build_session("local[4]", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            **{"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="basketrank-run-")
