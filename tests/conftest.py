"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from rankscope.session import local_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="rankscope-tests-")
    session = local_session(cores=4, shuffle_partitions=4, app="rankscope-tests", checkpoint_dir=f"{root}/checkpoint")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd tables)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
