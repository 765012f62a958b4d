"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with NULLs, repeated rows and keys).
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="monsoon-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("monsoon-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("none",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", float(v))
    return ("s", v)


def _close(a, b, rel):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((t[0], round(t[1], 4) if t[0] == "f" else t[1:]) for t in row)


def assert_same_rows(actual, expected, rel=1e-9):
    """Order-insensitive equality of two lists of row tuples, floats within ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: repr(_key(r)))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: repr(_key(r)))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ:\n{x}\n{y}"


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con
