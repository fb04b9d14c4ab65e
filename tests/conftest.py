from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.flights import generate_edge_case_tables, append_parquet_files
from tests.support.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def tables():
    """Synthetic raw tables with edge-case values, as lists of records."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tables, tmp_path_factory):
    """Data directory containing the edge-case `tables` as Parquet files."""
    return append_parquet_files(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def sample_dir():
    """Sample data directory containing about 24,000 flights."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
