"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from chorus.session import build_session
from folders import data_root

TABLES = (
    "raw_feedback", "processed_feedback", "amazon_reviews", "airline_tweets",
    "support_tickets", "yelp_reviews", "clothing_reviews", "manual_feedback",
    "annotated_feedback",
)


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chorus-tests-")
    session = build_session(
        master="local[8]", app_name="chorus-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="chorus-case-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
