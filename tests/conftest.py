"""Shared Spark session and source table fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhaul.session import get_local_session
from tests.awkward import make_edge_case_tables
from tests.support import configure_for_large_data, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=8)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that treats all inputs as too large to broadcast and keys with more than a few rows as skewed."""
    return configure_for_large_data(spark.newSession())


@pytest.fixture(params=["spark", "large"])
def any_size(request):
    """Run a test once with broadcast joins and once with the plans for large, skewed input."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables()
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Provide a factory that writes source tables and returns their directory. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
