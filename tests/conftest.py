"""Shared fixtures: one local Spark session and DuckDB views over the data folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import duckdb
import pytest
from data_folders import data_dir

from tributary.session import build_session
from tributary.tables import TABLES, table_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", app_name="tributary-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck_small():
    return duck_views(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views(data_dir("odd"))
