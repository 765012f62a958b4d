"""Bucketed series windows and dense ids against brute-force versions."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from monsoon.operators.ids import dense_ids

KEY = ["topic", "city_name", "country"]
T0 = datetime(2026, 3, 1)


def _rows(seed=1, n=400):
    """Observations of three cities; one city holds most rows, times cross
    day boundaries, and temperatures include NaN and NULL."""
    rnd = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        city = rnd.choice(["hot", "hot", "hot", "a", "b"])
        t = T0 + timedelta(minutes=rnd.randrange(0, 6 * 24 * 60))
        if (city, t) in used:
            continue
        used.add((city, t))
        r = rnd.random()
        temp = None if r < 0.05 else (float("nan") if r < 0.1 else round(rnd.uniform(-5, 40), 2))
        rows.append(("east_asia", city, "Japan", t, temp))
    return rows


@pytest.fixture(scope="module")
def obs(spark):
    return spark.createDataFrame(_rows(), "topic string, city_name string, country string, time timestamp_ntz, temperature double")


def _by_city(rows):
    out = {}
    for r in rows:
        out.setdefault(r[1], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r[3])
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_ids_are_dense_and_independent_of_partitioning(spark, partitions):
    rows = [("a" if i % 3 else "b", i * 13 % 1000) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(partitions)
    base = F.when(F.col("g") == "a", F.lit(100)).otherwise(F.lit(0))
    out = dense_ids(df, order=["k"], group=["g"], start=base, buckets=8).collect()
    for g, start in (("a", 100), ("b", 0)):
        ids = sorted(r["id"] for r in out if r["g"] == g)
        assert ids == list(range(start + 1, start + 1 + len(ids)))
    again = dense_ids(df.repartition(3), order=["k"], group=["g"], start=base, buckets=8).collect()
    assert sorted((r["g"], r["k"], r["id"]) for r in again) == sorted((r["g"], r["k"], r["id"]) for r in out)
