"""The distributed fetch job, with a transport that opens no socket."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from monsoon.operators.extract import fetch_outcome
from monsoon.sources.http import fetch_weather

SECRET = "made-up-api-key-for-the-test"


class MadeUpTimeout(Exception):
    pass


def transport(params, timeout):
    """A stand-in for the weather API: the answer depends only on the city."""
    assert params["appid"] == SECRET and params["lang"] == "en" and timeout == 10.0
    city = params["q"].split(",")[0]
    if city == "limited":
        return 429, '{"cod": 429}'
    if city == "missing":
        return 404, '{"cod": "404", "message": "city not found"}'
    if city == "slow":
        raise MadeUpTimeout(f"timed out: https://api.example/?appid={params['appid']}")
    if city == "maintenance":
        return 200, "<html>back soon</html>"
    return 200, json.dumps({"name": city, "sys": {"country": "VN"}})


def test_fetch_records_each_outcome_once(spark):
    cities = ["Huế", "limited", "missing", "slow", "maintenance"] * 3
    req = spark.createDataFrame(
        [(i, "southeast_asia", f"{c},VN", "en") for i, c in enumerate(cities)], "city_id bigint, topic string, q string, lang string"
    )
    out = fetch_weather(req, transport, api_key=SECRET, partitions=3, threads_per_task=4, rate_limit_pause=0.0)
    out = out.withColumn("outcome", fetch_outcome(F.col("status_code"), F.col("body"))).cache()
    rows = out.collect()
    assert sorted(r["city_id"] for r in rows) == list(range(len(cities)))
    by_city = {}
    for r in rows:
        by_city.setdefault(r["q"].split(",")[0], set()).add((r["status_code"], r["error"], r["outcome"]))
    assert by_city["Huế"] == {(200, None, "ok")}
    assert by_city["limited"] == {(429, None, "rate_limited")}
    assert by_city["missing"] == {(404, None, "http_error")}
    assert by_city["slow"] == {(None, "MadeUpTimeout", "transport_error")}
    assert by_city["maintenance"] == {(200, None, "invalid_json")}
    for r in rows:
        assert all(SECRET not in str(v) for v in r)
        assert r["elapsed_ms"] is not None and r["requested_at"] is not None


def test_rate_limit_pauses_without_retry(spark):
    calls = []

    def counting(params, timeout):
        calls.append(params["q"])
        return 429, "{}"

    req = spark.createDataFrame([(1, "east_asia", "Tokyo,JP", "en")], "city_id bigint, topic string, q string, lang string")
    rows = fetch_weather(req, counting, rate_limit_pause=0.01, partitions=1).collect()
    assert [r["status_code"] for r in rows] == [429]
