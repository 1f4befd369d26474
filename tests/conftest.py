"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from moodlens.session import build_session

TABLES = ["statuses", "rated_posts", "label_feed", "lexicon", "tracked_terms", "profanity_terms"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    session = build_session("local[8]", 8, "moodlens-tests", extra)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Order-insensitive multiset comparison; doubles agree to a relative ``rel``."""
    a = [tuple(_norm(v, 15) for v in r) for r in actual]
    e = [tuple(_norm(v, 15) for v in r) for r in expected]
    key = lambda r: repr(tuple(_norm(v, 5) for v in r))
    a.sort(key=key)
    e.sort(key=key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"{x} != {y}"
