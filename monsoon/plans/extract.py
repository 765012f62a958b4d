"""Extract-side jobs: catalogue, region assignment, requests, fetch outcomes,
and the batch extract that publishes successful answers to the topics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.regions import SOUTHEAST_ASIA
from monsoon.functions.times import instant_hour_utc
from monsoon.operators import extract as ex
from monsoon.operators.contract import STORED_COLUMNS
from monsoon.operators.dedup import first_by
from monsoon.operators.feed import decode_records
from monsoon.plans import common
from monsoon.session import new_work_dir, use_checkpoint_root
from monsoon.sources.tables import read_table
from monsoon.sources.topics import publish_to_log
from monsoon.streaming import etl

QUANTILE_ACCURACY = 10_000


def _entries(spark, tables_dir) -> DataFrame:
    return ex.catalog_entries(read_table(spark, tables_dir, "city_catalog", "city_id", "name", "country"))


def _assigned(spark, tables_dir) -> DataFrame:
    return ex.assign_region(_entries(spark, tables_dir), common.region_rows(spark, tables_dir))


def _outcomes(spark, tables_dir) -> DataFrame:
    return ex.classify_responses(read_table(spark, tables_dir, "fetch_responses"))


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue entries with a name and a country, exactly as stored."""
    return _entries(spark, tables_dir)


def cities_by_country(spark: SparkSession, tables_dir: str, code: str = "VN") -> DataFrame:
    """Catalogue cities whose country code equals ``code`` exactly."""
    return ex.cities_of_country(_entries(spark, tables_dir), code)


def city_count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue cities per configured country and topic, zero included."""
    rows = common.region_rows(spark, tables_dir)
    codes = [c for c, _, _ in rows]
    counts = (
        _entries(spark, tables_dir).filter(F.col("country").isin(*codes))
        .groupBy(F.col("country").alias("country_code")).agg(F.count(F.lit(1)).alias("cities"))
    )
    regions = read_table(spark, tables_dir, "region_codes", "country_code", "topic")
    # Both sides have at most one row per configured code.
    return regions.join(F.broadcast(counts), "country_code", "left").select(
        "country_code", "topic", F.coalesce(F.col("cities"), F.lit(0)).cast("bigint").alias("cities")
    )


def assign_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable catalogue cities of the configured countries, with their topic."""
    return _assigned(spark, tables_dir)


def request_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request parameters per assigned city (no API key)."""
    return ex.request_params(_assigned(spark, tables_dir))


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every logged fetch, one row per request."""
    return _outcomes(spark, tables_dir).select("request_id", "city_id", "outcome")


def fetch_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct cities per topic and outcome."""
    topics = _assigned(spark, tables_dir).select("city_id", "topic")
    o = _outcomes(spark, tables_dir).select("request_id", "city_id", "outcome")
    joined = o.join(topics, "city_id", "left").withColumn("topic", F.coalesce(F.col("topic"), F.lit("unassigned")))
    return joined.groupBy("topic", "outcome").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("city_id").alias("cities")
    )


def fetch_retry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose most recent fetch failed."""
    o = _outcomes(spark, tables_dir)
    last = first_by(o, ["city_id"], ("requested_at", "request_id"), ("request_id", "outcome", "requested_at"), last=True)
    return last.filter(F.col("outcome") != "ok").select(
        "city_id",
        F.col("request_id").alias("last_request_id"),
        F.col("outcome").alias("last_outcome"),
        F.col("requested_at").alias("last_requested_at"),
    )


def rate_limit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and rate-limited answers per UTC hour."""
    o = _outcomes(spark, tables_dir)
    out = o.groupBy(instant_hour_utc(F.col("requested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("outcome") == "rate_limited").alias("rate_limited")
    )
    return out.withColumn("share", F.col("rate_limited") / F.col("requests"))


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per outcome."""
    o = _outcomes(spark, tables_dir).filter(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = o.groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return out.select("outcome", "requests", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def extract_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the extract job publishes: one per distinct successful request
    of an assigned city, on that city's topic, the body as UTF-8 bytes."""
    o = _outcomes(spark, tables_dir).filter(F.col("outcome") == "ok").select("request_id", "city_id", "body")
    cities = _assigned(spark, tables_dir).select("city_id", "topic")
    return o.join(cities, "city_id").select("request_id", "topic", F.encode(F.col("body"), "UTF-8").alias("value"))


def extract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an extract run did per configured country: its cities, their
    requests by outcome, and cities without any published answer."""
    o = _outcomes(spark, tables_dir).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(F.col("outcome") == name).alias(name) for name in ex.OUTCOMES]
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("requests", *ex.OUTCOMES)]
    per_country = _assigned(spark, tables_dir).join(o, "city_id", "left").groupBy(F.col("country").alias("country_code")).agg(
        F.count(F.lit(1)).alias("cities"), *sums, F.count_if(F.coalesce(F.col("ok"), F.lit(0)) == 0).alias("silent_cities")
    ).withColumnRenamed("ok", "published")
    # Both sides have at most one row per configured code.
    regions = read_table(spark, tables_dir, "region_codes", "country_code", "topic")
    counts = ("cities", "requests", "published", *ex.OUTCOMES[1:], "silent_cities")
    return regions.join(F.broadcast(per_country), "country_code", "left").select(
        "country_code", "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def run_batch_extract(spark: SparkSession, tables_dir: str, root: str, run: str = "extract") -> DataFrame:
    """Publish every successful answer of an assigned city to its region's
    topic log ``root/log`` and write the run's report to ``root/report``.
    A run repeated under its name replaces both.  Returns the messages."""
    messages = extract_messages(spark, tables_dir)
    publish_to_log(messages, f"{root}/log", run)
    report = extract_report(spark, tables_dir).withColumn("run", F.lit(run))
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{root}/report")
    return messages


def weather_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch extract into a fresh folder; returns the published messages."""
    return run_batch_extract(spark, tables_dir, new_work_dir(spark, "weather_extract"))


def end_to_end_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract and load in one batch: publish the extracted messages, then
    decode, validate and load them into both target tables.  Returns the
    stored rows with the request that produced each."""
    root = new_work_dir(spark, "end_to_end_batch")
    messages = extract_messages(spark, tables_dir)
    publish_to_log(messages, root + "/log")
    records = messages.select(
        "request_id", "topic", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "value",
    )
    # Loaded per target and returned: decode the messages once.
    use_checkpoint_root(spark)
    decoded = decode_records(records, common.region_rows(spark, tables_dir), keep_raw=True, carry=("request_id",)).checkpoint()
    routes = [
        replace(r, order=("request_id",)) for r in etl.routes_under(root)
    ]
    etl.create_targets(spark, routes)
    etl.in_parallel([lambda r=r: etl.load_batch(decoded.filter(F.col("topic") == r.topic), 0, r) for r in routes])
    stored = decoded.filter(F.col("reason").isNull())
    sea = F.col("topic") == F.lit(SOUTHEAST_ASIA)
    measures = [
        F.when(sea, F.col(m).cast("float").cast("double")).otherwise(F.col(m).cast("double")).alias(m)
        for m in ("temperature", "humidity", "wind_speed")
    ]
    return stored.select("request_id", F.col("topic").alias("target"), *STORED_COLUMNS[:3], *measures)


def run_extract(
    spark: SparkSession,
    tables_dir: str,
    transport,
    api_key: str,
    publish,
    partitions: int = 2,
    threads_per_task: int = 20,
    timeout: float = 10.0,
    rate_limit_pause: float = 10.0,
) -> dict[str, DataFrame]:
    """The live extract job: fetch the weather for every assigned city, keep
    the answers (materialised once, so a retried task or a second read never
    sends the requests again), publish every successful document to its
    topic with ``publish(messages)``, and return the fetch log and reports.

    ``publish`` takes a ``topic, value`` DataFrame -- for example
    ``lambda m: publish_to_kafka(m, servers)`` or
    ``lambda m: publish_to_log(m, path)``; a failed publish fails the job.
    """
    from monsoon.sources.http import fetch_weather

    use_checkpoint_root(spark)
    requests_df = ex.request_params(_assigned(spark, tables_dir))
    answers = fetch_weather(
        requests_df, transport, api_key=api_key, timeout=timeout, partitions=partitions,
        threads_per_task=threads_per_task, rate_limit_pause=rate_limit_pause,
    ).withColumn("outcome", ex.fetch_outcome(F.col("status_code"), F.col("body"))).checkpoint()
    messages = answers.filter(F.col("outcome") == "ok").select("topic", F.encode(F.col("body"), "UTF-8").alias("value"))
    publish(messages)
    return {
        "fetch_log": answers,
        "processed": city_count_by_country(spark, tables_dir),
        "dropped": answers.filter(F.col("outcome") != "ok").groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("responses")),
    }
