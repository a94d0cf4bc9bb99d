"""Shared fixtures. Tests that need a Spark session are marked, so ``-m "not spark"`` runs only the fast tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest

from askwave.plans.scratch import CHECKPOINT_SETTING
from askwave.session import build_session
from tests.compare import connect, get_reference_sql
from tests.lopsided import write_skewed_tables
from tests.tables import write_tables


def pytest_itemcollected(item):
    if "spark" in item.fixturenames:
        item.add_marker(pytest.mark.spark)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(
        "askwave tests", os.environ.get("TEST_MASTER", "local[*]"), settings
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a full set of input tables, preferring the variant with extra nulls and duplicates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(root / "odd" if (root / "odd").is_dir() else root / "sf0.01")


@pytest.fixture(scope="session", params=["given", "lopsided"])
def tables_dir(request, tmp_path_factory) -> str:
    """Parametrize over the provided tables and small skewed tables that each have a hot key."""
    if request.param == "given":
        return request.getfixturevalue("data_dir")
    return write_skewed_tables(tmp_path_factory.mktemp("lopsided"))


@pytest.fixture(params=[pytest.param("library", marks=pytest.mark.spark), "statement"])
def run(request, tmp_path_factory):
    """Run a query on handwritten tables, once in Spark and once as its DuckDB reference SQL.

    Checking both against the same hand-computed values validates the reference SQL as a test oracle.
    """

    def run_query(query, **tables) -> list[dict]:
        folder = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        if request.param == "library":
            return query(request.getfixturevalue("spark"), folder).toArrow().to_pylist()
        with connect(folder) as connection:
            return pa.table(connection.sql(get_reference_sql(query))).to_pylist()

    return run_query
