"""Rollups, rankings, sketches and series analytics over the observations.

Inputs are the valid records of the subscribed topics, or their deduplicated
form (one row per topic, city, country and observation time).  Aggregations
are hash aggregations with map-side partial combine; series windows go
through :mod:`monsoon.operators.series` so that a hot city is split by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.times import micros_to_ntz, ntz_date, ntz_hour, ntz_micros
from monsoon.operators.dedup import first_by
from monsoon.operators.extract import assign_region, catalog_entries
from monsoon.operators.feed import CITY_KEY, OBSERVATION_KEY
from monsoon.operators.series import (
    DAY_MICROS,
    HOUR_MICROS,
    neighbour_row,
    prior_max,
    time_bucket,
    trailing_window,
)
from monsoon.plans import common
from monsoon.plans.common import finite
from monsoon.plans.feed import lag_seconds
from monsoon.sources.tables import read_table

QUANTILE_ACCURACY = 10_000


def _finite_temps(spark, tables_dir) -> DataFrame:
    return common.deduplicated(spark, tables_dir).filter(finite("temperature").isNotNull())


def hourly_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly summary per city over deduplicated observations."""
    d = common.deduplicated(spark, tables_dir)
    t = finite("temperature")
    return d.groupBy(*CITY_KEY, ntz_hour(F.col("time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(t).alias("avg_temperature"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.max(finite("wind_speed")).alias("max_wind_speed"),
    )


def daily_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary per topic and country over deduplicated observations."""
    d = common.deduplicated(spark, tables_dir)
    t = finite("temperature")
    return d.groupBy("topic", "country", ntz_date(F.col("time")).alias("date")).agg(
        F.count_distinct("city_name").alias("cities"),
        F.count(F.lit(1)).alias("observations"),
        F.avg(t).alias("avg_temperature"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
    )


def local_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily min and max temperature per city by the city's local calendar day."""
    obs = common.observations(spark, tables_dir, extra=True)
    first = first_by(obs, OBSERVATION_KEY, common.PUBLISH_ORDER, ("temperature", "offset_seconds"))
    local_date = ntz_date(F.timestamp_add("SECOND", F.col("offset_seconds"), F.col("time")))
    t = finite("temperature")
    return (
        first.withColumn("local_date", local_date)
        .filter(F.col("local_date").isNotNull())
        .groupBy(*CITY_KEY, "local_date")
        .agg(F.count(F.lit(1)).alias("observations"), F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"))
    )


def coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each configured country's catalogued cities that
    delivered at least one valid observation (matched by document city id)."""
    rows = common.region_rows(spark, tables_dir)
    assigned = assign_region(catalog_entries(read_table(spark, tables_dir, "city_catalog")), rows)
    assigned_counts = assigned.groupBy(F.col("country").alias("country_code")).agg(F.count(F.lit(1)).alias("cities_assigned"))
    obs = common.observations(spark, tables_dir, extra=True).select("city_id", ntz_date(F.col("time")).alias("date"))
    reporting = (
        obs.filter(F.col("city_id").isNotNull()).distinct()
        .join(assigned.select("city_id", F.col("country").alias("country_code")), "city_id")
        .groupBy("country_code", "date").agg(F.count(F.lit(1)).alias("cities_reporting"))
    )
    codes = F.array(*[F.lit(c) for c, _, _ in rows])
    span = obs.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).filter(F.col("lo").isNotNull())
    grid = (
        span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
        .select(F.explode(codes).alias("country_code"), "date")
    )
    # assigned_counts has at most one row per configured code.
    out = grid.join(F.broadcast(assigned_counts), "country_code", "left").join(reporting, ["country_code", "date"], "left")
    cities_assigned = F.coalesce(F.col("cities_assigned"), F.lit(0)).cast("bigint")
    cities_reporting = F.coalesce(F.col("cities_reporting"), F.lit(0)).cast("bigint")
    return out.select(
        "country_code", "date",
        cities_assigned.alias("cities_assigned"),
        cities_reporting.alias("cities_reporting"),
        F.when(cities_assigned > 0, cities_reporting / cities_assigned).alias("share"),
    )


def as_of_snapshot(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """Each city's latest valid observation at or before ``as_of`` (UTC wall time);
    among copies of that time the latest published gives the measures."""
    obs = common.observations(spark, tables_dir).filter(F.col("time") <= F.lit(as_of).cast("timestamp_ntz"))
    return first_by(
        obs, CITY_KEY, ("time", *common.PUBLISH_ORDER), ("time", *common.MEASURES), last=True
    )


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per topic, country and one-degree temperature bin."""
    d = _finite_temps(spark, tables_dir)
    return d.groupBy("topic", "country", F.floor("temperature").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("observations")
    )


def hottest_cities_daily(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Top ``top`` cities per topic, country and day by daily maximum
    temperature, ties included."""
    d = _finite_temps(spark, tables_dir)
    daily = d.groupBy("topic", "country", ntz_date(F.col("time")).alias("date"), "city_name").agg(
        F.max("temperature").alias("max_temperature")
    )
    w = Window.partitionBy("topic", "country", "date").orderBy(F.col("max_temperature").desc())
    ranked = daily.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top)


def top_with_ties(df: DataFrame, value: str, top: int) -> DataFrame:
    """Rows whose ``value`` ranks within ``top`` (descending, ties included),
    with ``rank`` = 1 + number of rows with a strictly greater value.

    The cut-off is found with a distributed top-k (each partition keeps its
    ``top`` best), and ranks are computed on the at most ``top`` distinct
    values above it, so no step moves the whole input into one task.
    """
    best = [r[0] for r in df.select(value).orderBy(F.col(value).desc()).limit(top).collect()]
    if not best:
        return df.withColumn("rank", F.lit(None).cast("int")).limit(0)
    cutoff = best[-1]
    kept = df.filter(F.col(value) >= F.lit(cutoff))
    # At most `top` distinct values are >= the top-th largest value.
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), value)


def windiest_cities(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` cities by strongest observed wind, ties included."""
    d = common.deduplicated(spark, tables_dir).filter(finite("wind_speed").isNotNull())
    per_city = d.groupBy(*CITY_KEY).agg(F.max("wind_speed").alias("max_wind_speed"))
    return top_with_ties(per_city, "max_wind_speed", top).select(*CITY_KEY, "max_wind_speed", "rank")


def approx_distinct_cities_hourly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact record count and HyperLogLog++ estimate of distinct cities per
    topic and observation hour."""
    obs = common.observations(spark, tables_dir)
    return obs.groupBy("topic", ntz_hour(F.col("time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.struct("city_name", "country"), rsd).alias("cities"),
    )


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per country."""
    d = _finite_temps(spark, tables_dir)
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = d.groupBy("topic", "country").agg(F.count(F.lit(1)).alias("observations"), q.alias("_q"))
    return out.select("topic", "country", "observations", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of publish lag per topic."""
    obs = common.observations(spark, tables_dir).select("topic", lag_seconds(F.col("publish_time"), F.col("time")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = obs.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select("topic", "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_cities(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Cities with at least ``share`` of all valid records, with their counts.

    Counting is a hash aggregation with map-side combine, so the hot city
    itself is reduced on every mapper; only one number (the total) reaches
    the Spark driver."""
    obs = common.observations(spark, tables_dir)
    per_city = obs.groupBy(*CITY_KEY).agg(F.count(F.lit(1)).alias("records"))
    total = per_city.agg(F.sum("records")).first()[0] or 0
    return per_city.filter(F.col("records") >= F.lit(share * total))


def rolling_24h_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour observation count and mean temperature per city."""
    d = common.deduplicated(spark, tables_dir).select(*CITY_KEY, "time", "temperature")
    # Temperatures have two places; whole hundredths add up exactly in any order.
    hundredths = F.rint(finite("temperature") * 100)
    out = trailing_window(
        d, CITY_KEY, "time", DAY_MICROS,
        sums={"window_observations": F.lit(1), "_total": hundredths, "_known": F.when(hundredths.isNotNull(), 100)},
    )
    return out.select(*CITY_KEY, "time", "window_observations", (F.col("_total") / F.col("_known")).alias("rolling_avg_temperature"))


def temperature_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature change since each city's previous observation."""
    d = common.deduplicated(spark, tables_dir).select(*CITY_KEY, "time", "temperature")
    out = neighbour_row(d, CITY_KEY, "time", ["temperature"], prefix="previous_")
    return out.withColumn("change", F.col("temperature") - F.col("previous_temperature"))


def reporting_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 3 * 3600) -> DataFrame:
    """Reporting sessions per city: runs of observations with no gap longer than ``gap_seconds``."""
    d = common.deduplicated(spark, tables_dir).select(*CITY_KEY, "time")
    prev = neighbour_row(d, CITY_KEY, "time", [], prefix="prev_")
    gap_us = gap_seconds * 1_000_000
    starts = F.col("prev_time").isNull() | ((ntz_micros(F.col("time")) - ntz_micros(F.col("prev_time"))) > F.lit(gap_us))
    marked = prior_max(
        prev.select(*CITY_KEY, "time", starts.alias("_start")),
        CITY_KEY, ["time"], time_bucket(F.col("time")),
        F.when(F.col("_start"), F.col("time")), "session_start", inclusive=True,
    )
    return marked.groupBy(*CITY_KEY, "session_start").agg(
        F.max("time").alias("session_end"), F.count(F.lit(1)).alias("observations")
    )


def heat_streaks(spark: SparkSession, tables_dir: str, threshold: float = 35.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose maximum temperature
    reaches ``threshold``, per city."""
    d = _finite_temps(spark, tables_dir)
    daily = d.groupBy(*CITY_KEY, ntz_date(F.col("time")).alias("date")).agg(F.max("temperature").alias("tmax"))
    hot = daily.filter(F.col("tmax") >= F.lit(threshold))
    # One row per city and hot day: a per-city window over days stays small.
    w = Window.partitionBy(*CITY_KEY).orderBy("date")
    islands = hot.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    streaks = islands.groupBy(*CITY_KEY, "_grp").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("tmax").alias("peak_temperature"),
    )
    return streaks.filter(F.col("days") >= min_days).drop("_grp")


def hourly_temperature_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's temperature on every whole hour between its first and last
    observation, linearly interpolated between neighbouring observations."""
    d = _finite_temps(spark, tables_dir).select(*CITY_KEY, "time", "temperature")
    pairs = neighbour_row(d, CITY_KEY, "time", ["temperature"], prefix="next_", following=True)
    t0 = ntz_micros(F.col("time"))
    t1 = ntz_micros(F.col("next_time"))
    hour = F.lit(HOUR_MICROS)
    h_start = F.ceil(t0 / hour) * hour
    whole = (t0 % hour) == 0
    h_end = F.when(t1.isNotNull(), F.floor((t1 - 1) / hour) * hour).when(whole, t0).otherwise(h_start - hour)
    hours = F.when(h_start <= h_end, F.sequence(h_start, h_end, hour)).otherwise(F.array().cast("array<bigint>"))
    exploded = pairs.select(
        *CITY_KEY, t0.alias("_t0"), t1.alias("_t1"), "temperature", "next_temperature",
        F.explode(hours).alias("_h"),
    )
    exact = F.col("_h") == F.col("_t0")
    value = F.when(exact, F.col("temperature")).otherwise(
        F.col("temperature") + (F.col("next_temperature") - F.col("temperature"))
        * (F.col("_h") - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))
    )
    return exploded.select(*CITY_KEY, micros_to_ntz(F.col("_h")).alias("hour"), value.alias("temperature"), (~exact).alias("interpolated"))


def out_of_order_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records that arrive after a newer observation of the same city."""
    obs = common.observations(spark, tables_dir).select(*CITY_KEY, "partition", "offset", "publish_time", "time")
    day = F.floor(F.unix_micros("publish_time") / F.lit(DAY_MICROS))
    marked = prior_max(obs, CITY_KEY, common.PUBLISH_ORDER, day, F.col("time"), "prior_max_time")
    return marked.filter(F.col("time") < F.col("prior_max_time")).select(
        "topic", "partition", "offset", "city_name", "country", "time", "prior_max_time"
    )


# Origin of the trend's x axis (UTC wall time).
TREND_ORIGIN = "2026-01-01 00:00:00"


def city_temperature_trend(spark: SparkSession, tables_dir: str, min_rows: int = 48) -> DataFrame:
    """Least-squares temperature trend per city, in degrees per day.

    Computed from mergeable moments (count, means, co-moments), so each city
    is reduced map-side and the fit never needs a city's rows in one place."""
    d = _finite_temps(spark, tables_dir)
    origin = F.lit(TREND_ORIGIN).cast("timestamp_ntz")  # a text cast: no time zone involved
    x = (ntz_micros(F.col("time")) - ntz_micros(origin)) / F.lit(float(DAY_MICROS))
    m = d.select(*CITY_KEY, x.alias("x"), F.col("temperature").alias("y")).groupBy(*CITY_KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cxy"),
    )
    m = m.filter((F.col("observations") >= min_rows) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    return m.select(
        *CITY_KEY, "observations",
        slope.alias("slope_per_day"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def temperature_anomalies(spark: SparkSession, tables_dir: str, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Observations more than ``z_limit`` standard deviations from their city's mean."""
    d = _finite_temps(spark, tables_dir).select(*CITY_KEY, "time", "temperature")
    stats = d.groupBy(*CITY_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("temperature").alias("city_mean"), F.stddev_pop("temperature").alias("city_std")
    ).filter((F.col("_n") >= min_rows) & (F.col("city_std") > 0))
    z = (F.col("temperature") - F.col("city_mean")) / F.col("city_std")
    return d.join(stats, list(CITY_KEY)).select(*CITY_KEY, "time", "temperature", "city_mean", "city_std", z.alias("z")).filter(
        F.abs(F.col("z")) > F.lit(z_limit)
    )
