"""Fixtures for the sample corpus."""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(request):
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    """Return a function that reads the rows of a sample table."""
    return lambda name: pq.read_table(f"{corpus}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def corpus_texts(corpus_rows):
    """Map each sample document ID to its text, replacing nulls with empty strings."""
    return {row["doc_id"]: row["text"] or "" for row in corpus_rows("documents")}


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    """Yield a function that runs a DuckDB statement over the sample tables and returns its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).fetchall()
