"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tessera.session import local_session

TABLES = (
    "transfer_ledger ad_actions payroll retail_invoices census_adults bike_hourly incident_records "
    "car_listings heart_exams forest_plots bank_customers production_monthly embeddings"
).split()


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app="tessera-tests")
    s.sparkContext.setLogLevel("OFF")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return str(v.normalize()) if hasattr(v, "normalize") else str(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(values, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in values), key=repr)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6):
    """Compare a Spark result with DuckDB SQL: columns, row count and values."""
    con = duck(data_dir)
    rel = con.sql(sql)
    expected = rel.fetchall()
    cols = [c for c in rel.columns]
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    assert list(spark_df.columns) == cols or sorted(spark_df.columns) == sorted(cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows_of(got, digits), rows_of(expected, digits)
    for x, y in zip(a, b):
        assert _close(x, y, digits), (x, y)


def _close(x, y, digits):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-6, abs_tol=10 ** (-digits + 1)):
                return False
        elif u != v:
            return False
    return True
