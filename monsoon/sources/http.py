"""Fetching current weather for every city as a distributed job.

One GET per request row, inside ``mapInPandas`` tasks: ``partitions`` tasks
run at once, each with up to ``threads_per_task`` requests in flight, so the
total concurrency is their product.  A failure of one request never affects
the others; it is recorded as a status code, or as the exception's class
name for transport errors.  A 429 answer pauses that worker for
``rate_limit_pause`` seconds and is not retried.

The API key is attached inside the task when the request is sent; it is
never a column, and error texts (which can contain the URL) are never kept.
The transport is a parameter -- ``transport(params, timeout) -> (status,
body)`` -- so the job can run against any HTTP client.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

FETCH_SCHEMA = (
    "city_id bigint, topic string, q string, requested_at timestamp, "
    "status_code int, body string, error string, elapsed_ms int"
)

Transport = Callable[[dict, float], tuple[int, str]]


def requests_transport(endpoint: str) -> Transport:
    """A transport sending a GET to ``endpoint`` with the ``requests`` library."""

    def send(params: dict, timeout: float) -> tuple[int, str]:
        import requests

        resp = requests.get(endpoint, params=params, timeout=timeout)
        return resp.status_code, resp.text

    return send


def fetch_weather(
    requests_df: DataFrame,
    transport: Transport,
    api_key: str = "",
    timeout: float = 10.0,
    partitions: int = 2,
    threads_per_task: int = 20,
    rate_limit_pause: float = 10.0,
) -> DataFrame:
    """Send one request per row of ``city_id, topic, q, lang`` and record the answer."""

    def run(batches):
        import time
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd

        def one(row):
            params = {"q": row["q"], "appid": api_key, "lang": row["lang"]}
            started = pd.Timestamp.now(tz="UTC")
            t0 = time.monotonic()
            status = body = error = None
            try:
                status, body = transport(params, timeout)
                if status == 429 and rate_limit_pause > 0:
                    time.sleep(rate_limit_pause)
            except Exception as exc:  # any transport failure is recorded by class name
                error = type(exc).__name__
            elapsed = int((time.monotonic() - t0) * 1000)
            return (row["city_id"], row["topic"], row["q"], started, status, body, error, elapsed)

        cols = ["city_id", "topic", "q", "requested_at", "status_code", "body", "error", "elapsed_ms"]
        for pdf in batches:
            rows = pdf.to_dict("records")
            with ThreadPoolExecutor(max_workers=max(1, threads_per_task)) as pool:
                out = list(pool.map(one, rows))
            frame = pd.DataFrame(out, columns=cols)
            frame["status_code"] = frame["status_code"].astype("Int32")
            frame["elapsed_ms"] = frame["elapsed_ms"].astype("Int32")
            yield frame

    return requests_df.select("city_id", "topic", "q", "lang").repartition(partitions).mapInPandas(run, FETCH_SCHEMA)
