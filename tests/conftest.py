"""Shared fixtures: one local Spark session and the sample tables named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "shop_pages", "listings_wide", "listings_narrow", "members", "signups", "point_ledger", "photo_results",
    "receipt_results", "places", "probes", "activity_log", "search_queries",
)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ecoshelf-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ecoshelf-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if isinstance(v, dict):
            return tuple(norm(x) for x in v.values())
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected_rows, digits: int = 6):
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    exp = normalized(expected_rows, digits)
    if got != exp:
        only_got = [r for r in got if r not in exp][:5]
        only_exp = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; only in Spark: {only_got}; only expected: {only_exp}")
