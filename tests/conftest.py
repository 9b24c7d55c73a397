"""Shared fixtures: one local session, the test-data folder, a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import pytest

from audience_engine.session import build_session

OWN_TABLES = [
    "renter_activity", "renter_profiles", "suppression_list", "renter_send_scores", "segments",
    "campaign_runs", "dag_runs", "send_batches", "delivery_log", "provider_export",
    "sent_ledger_docs", "message_log",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ae-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ae-test-")
