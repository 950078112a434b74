"""Shared Spark session and table fixtures."""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from groundshift.schema import TABLE_SCHEMAS
from groundshift.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder within TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rows(request):
    """Return the rows of each sample table, with handwritten edge cases appended."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")
    return {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS.get(name, [])
        for name in TABLE_SCHEMAS
    }


@pytest.fixture(scope="session")
def tables(spark, rows, tmp_path_factory):
    """Write ``rows`` as Parquet tables to a temporary directory and return its path."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, table_rows in rows.items():
        write_table(tables_dir / f"{name}.parquet", name, table_rows)
    return str(tables_dir)


@pytest.fixture(scope="session")
def run_sql(tables):
    """Yield a function that runs a DuckDB statement over ``tables`` and returns its rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    yield lambda statement: connection.sql(statement).to_arrow_table().to_pylist()
    connection.close()
