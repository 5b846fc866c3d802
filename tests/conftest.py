"""Shared fixtures: one local Spark session, DuckDB over the landing tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from feedkeep.session import build_session

TABLES = ("landed_files", "order_rows", "order_item_rows", "product_rows")


def data_dir(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedkeep-tests-")
    s = build_session("local[4]", app="feedkeep-tests", shuffle_partitions=4,
                      checkpoint_dir=os.path.join(scratch, "checkpoints"),
                      warehouse_dir=os.path.join(scratch, "warehouse"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.001")


def duck_over(folder: str):
    """A DuckDB connection with the landing tables of ``folder`` as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_over(tables_dir)


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="feedkeep-run-")
