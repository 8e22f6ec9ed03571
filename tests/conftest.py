"""Shared fixtures: one local session and the folder of saved tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidewater-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tidewater-tests-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """The saved tables at the smallest scale, or at ``TIDEWATER_TEST_SCALE`` (sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], os.environ.get("TIDEWATER_TEST_SCALE", "sf0.001"))


@pytest.fixture(scope="session")
def tables_mid():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def rows_of(df, *cols):
    """Rows as sorted tuples, None sorted first, for order-free comparison."""
    data = [tuple(r[c] for c in cols) if cols else tuple(r) for r in df.collect()]
    return sorted(data, key=lambda t: tuple((x is not None, str(x)) for x in t))
