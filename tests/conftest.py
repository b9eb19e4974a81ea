"""Shared fixtures: one local Spark session in UTC and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and the ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import sys
import time

import pytest

from mercato.session import local_session

# Collected timestamps become naive Python datetimes in the process time zone;
# UTC keeps them equal to DuckDB's.
os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        app_name="mercato-tests",
        shuffle_partitions=8,
        checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def smallest() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
