"""Shared fixtures for the Spark session and the input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_with_edge_cases
from tests.tables import build_local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_local_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the sample tables plus a skewed product key and edge-case rows."""
    return write_with_edge_cases(sample_dir, tmp_path_factory.mktemp("odd_tables"))
