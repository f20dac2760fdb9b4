"""Shared fixtures: one local Spark session for the whole run and the folder of generated tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cuvee.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="cuvee-tests")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        # only where the session names no shared folder (as on a single machine): a private one
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cuvee-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
