"""Cross-checks between the catalogue, the fetch log and the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.times import instant_to_utc_ntz, ntz_date, ntz_hour
from monsoon.operators import extract as ex
from monsoon.plans import common
from monsoon.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def station_drift(spark: SparkSession, tables_dir: str, far_km: float = 25.0) -> DataFrame:
    """Per catalogue city: how far the stations that answered for it lie from
    its catalogue coordinates (valid records matched by document city id,
    both coordinates present).  ``far_records`` counts answers more than
    ``far_km`` away -- a sign the API matched another place of the same name."""
    obs = common.observations(spark, tables_dir, extra=True).filter(
        F.col("city_id").isNotNull() & F.col("doc_lat").isNotNull() & F.col("doc_lon").isNotNull()
    ).groupBy("city_id", "doc_lat", "doc_lon").agg(F.count(F.lit(1)).alias("n"))  # a busy city's stations, not its records, meet the catalogue
    catalog = read_table(spark, tables_dir, "city_catalog", "city_id", "coord").filter(
        F.col("coord.lat").isNotNull() & F.col("coord.lon").isNotNull()
    ).select("city_id", F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon"))
    d = obs.join(catalog, "city_id").select(
        "city_id", "n", haversine_km(F.col("lat"), F.col("lon"), F.col("doc_lat"), F.col("doc_lon")).alias("km")
    )
    return d.groupBy("city_id").agg(
        F.sum("n").alias("records"),
        (F.sum(F.col("km") * F.col("n")) / F.sum("n")).alias("mean_km"),
        F.max("km").alias("max_km"),
        F.sum(F.when(F.col("km") > far_km, F.col("n")).otherwise(0)).alias("far_records"),
    )


def fetch_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue city id and UTC day: successful fetches (distinct
    requests with outcome ok, by request time) against valid observations
    delivered on the topics (by document city id and publish time).  A
    persistent gap points at messages lost between fetch and topic."""
    fetched = (
        ex.classify_responses(read_table(spark, tables_dir, "fetch_responses"))
        .filter(F.col("outcome") == "ok")
        .groupBy("city_id", ntz_date(instant_to_utc_ntz(F.col("requested_at"))).alias("date"))
        .agg(F.count(F.lit(1)).alias("ok_fetches"))
    )
    delivered = (
        common.observations(spark, tables_dir, extra=True).filter(F.col("city_id").isNotNull())
        .groupBy("city_id", ntz_date(instant_to_utc_ntz(F.col("publish_time"))).alias("date"))
        .agg(F.count(F.lit(1)).alias("delivered"))
    )
    both = fetched.join(delivered, ["city_id", "date"], "full")
    ok = F.coalesce(F.col("ok_fetches"), F.lit(0)).cast("bigint")
    dl = F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint")
    return both.select("city_id", "date", ok.alias("ok_fetches"), dl.alias("delivered"), (ok - dl).alias("gap"))


def city_hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assigned catalogue city: in how many whole UTC hours of the feed's
    span (first to last hour with any valid observation) it delivered at
    least one valid observation, matched by document city id.  Cities that
    never reported get zero; ``missing_hours`` is what a refetch should
    target."""
    assigned = ex.assign_region(
        ex.catalog_entries(read_table(spark, tables_dir, "city_catalog", "city_id", "name", "country")),
        common.region_rows(spark, tables_dir),
    ).select("city_id", "topic")
    obs = common.observations(spark, tables_dir, extra=True).select("city_id", ntz_hour(F.col("time")).alias("hour"))
    span = obs.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    hours = 0 if span["lo"] is None else (span["hi"] - span["lo"]).days * 24 + (span["hi"] - span["lo"]).seconds // 3600 + 1
    # Distinct (city, hour) first: the busy city collapses map-side.
    reported = (
        obs.filter(F.col("city_id").isNotNull()).distinct()
        .groupBy("city_id").agg(F.count(F.lit(1)).alias("reported_hours"))
    )
    out = assigned.join(reported, "city_id", "left").select(
        "city_id", "topic", F.lit(hours).cast("bigint").alias("span_hours"),
        F.coalesce(F.col("reported_hours"), F.lit(0)).cast("bigint").alias("reported_hours"),
    )
    return out.withColumn("missing_hours", F.col("span_hours") - F.col("reported_hours")).withColumn(
        "share", F.when(F.col("span_hours") > 0, F.col("reported_hours") / F.col("span_hours"))
    )


def rate_limit_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested city: distinct requests, rate-limited answers, other
    failures (any outcome but ok), and the shares of both -- to spread the
    polling of cities that draw rate limits."""
    o = ex.classify_responses(read_table(spark, tables_dir, "fetch_responses"))
    out = o.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "rate_limited").alias("rate_limited"),
        F.count_if(~F.col("outcome").isin("ok", "rate_limited")).alias("failed"),
    )
    return out.select(
        "city_id", "requests", "rate_limited", "failed",
        (F.col("rate_limited") / F.col("requests")).alias("rate_limited_share"),
        (F.col("failed") / F.col("requests")).alias("failed_share"),
    )
