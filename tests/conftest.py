"""Shared fixtures: one SparkSession and one small, deliberately dirty dataset for the whole test suite."""

from __future__ import annotations

import pytest

from tests import made_up
from tickloom.operators.ranking import ROWS_PER_TASK
from tickloom.session import local_session
from tickloom.sources.store import Workspace


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, memory="6g")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def tiny_tasks(spark):
    """Set the rows-per-task limit to zero so that every group exceeds it."""
    spark.conf.set(ROWS_PER_TASK, "0")
    yield
    spark.conf.unset(ROWS_PER_TASK)
