"""Shared fixtures: one local Spark session, the test tables and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="farebox-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("farebox-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{work}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir):
    """The smallest scale of the test tables."""
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="farebox-run-")


TABLES = ("transport_types", "operators", "stations", "wide_feed", "terminal_feed",
          "daily_ridership", "station_entries", "terminal_services")


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("z", None)
    return ("s", v)


def _sort_key(row):
    return tuple((k, "" if x is None else (x if not isinstance(x, float) or not math.isnan(x) else "nan"))
                 for k, x in (_norm(v) for v in row))


def _close(a, b):
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka != kb:
        return False
    if ka == "n":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-6)
    return va == vb


def assert_same_rows(actual, expected, ordered: bool = False):
    """Compare two lists of row tuples, ignoring order unless ``ordered``."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: repr(_sort_key(r)))
        expected = sorted(expected, key=lambda r: repr(_sort_key(r)))
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {a} != {e}"


def assert_matches_sql(df, sql: str, root: str):
    assert_same_rows(df.collect(), duckdb_rows(sql, root))
