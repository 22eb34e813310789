import os

import duckdb
import pytest

from demlake.session import build_session
from demlake.sources.tables import TABLES, table_path


def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder with test tables")
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app="demlake-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
           "spark.python.unix.domain.socket.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return scale_dir("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf01() -> str:
    return scale_dir("sf0.1")
