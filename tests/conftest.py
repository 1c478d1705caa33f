"""Shared fixtures: one local Spark session, table folders from TEST_DATA_DIR, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("quarry-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="quarry-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, key_len: int | None = None, rel: float = 1e-6):
    """Compare two row sets ignoring order; floats within ``rel``; keys are the first ``key_len``."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), (len(left), len(right))

    def sort_key(row):
        k = row[:key_len] if key_len else row
        return tuple((x is None, str(_norm(x, 6))) for x in k)

    left.sort(key=sort_key)
    right.sort(key=sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if hasattr(y, "tzinfo") and y is not None and getattr(y, "tzinfo", None) is not None:
                y = y.replace(tzinfo=None)
            if hasattr(x, "tzinfo") and x is not None and getattr(x, "tzinfo", None) is not None:
                x = x.replace(tzinfo=None)
            assert _close(x, y, rel), (a, b)
