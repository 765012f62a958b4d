"""Jobs that set cities beside each other and beside their own past."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.times import ntz_date
from monsoon.operators.dedup import first_by
from monsoon.operators.neighbours import nearest_places
from monsoon.operators.series import neighbour_row
from monsoon.plans import common
from monsoon.plans.common import finite
from monsoon.session import use_checkpoint_root
from monsoon.sources.tables import read_table


EARTH_RADIUS_KM = 6371.0


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per catalogue city with coordinates and UTC date:
    ``city_id, date, temperature, lat, lon, country``.  Cities are found by the
    document's city id; repeated deliveries count once."""
    observed = common.observations(spark, tables_dir, extra=True).select("city_id", "time", finite("temperature").alias("temperature"))
    daily = (
        observed.dropna().distinct().groupBy("city_id", ntz_date(F.col("time")).alias("date")).agg(F.avg("temperature").alias("temperature"))
    )
    catalog = read_table(spark, tables_dir, "city_catalog", "city_id", "coord", "country").select("city_id", "coord.lat", "coord.lon", "country")
    return daily.join(catalog.filter("lat is not null and lon is not null"), "city_id")


def neighbour_temperature_check(spark: SparkSession, tables_dir: str, neighbours: int = 5) -> DataFrame:
    """Daily mean temperature of each city beside that of its nearest reporting cities.

    A faulty station or a wrong coordinate stands out against cities near by,
    even if the city's own past looks the same.  Cities are catalogue entries
    with coordinates, found by the document's city id; the same neighbours
    serve every date, and a date counts those that reported on it.
    """
    use_checkpoint_root(spark)
    daily = daily_means(spark, tables_dir).checkpoint()
    cities = daily.select(F.col("city_id").alias("id"), "lat", "lon").distinct()
    near = nearest_places(cities, neighbours).withColumnRenamed("id", "city_id")
    theirs = daily.select(F.col("city_id").alias("neighbour_id"), "date", F.col("temperature").alias("theirs"))
    around = near.join(theirs, "neighbour_id").groupBy("city_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.avg("theirs").alias("neighbour_temperature")
    )
    return daily.join(around, ["city_id", "date"]).select("city_id", "date", "temperature", "neighbours", "neighbour_temperature")


ATTRIBUTES = ("city_name", "country", "utc_offset")


def city_versions(reports: DataFrame) -> DataFrame:
    """Dated versions of ``reports(city_id, time, city_name, country, utc_offset)``, one report per city and time.

    A version holds from the first report with its attributes until the next
    one with others (``valid_to``, NULL for the last), so that an observation
    joins the version with ``valid_from <= time < valid_to``.
    """
    before = neighbour_row(reports, ["city_id"], "time", ATTRIBUTES, "old_")
    same = [F.col(c).eqNullSafe(F.col("old_" + c)) for c in ATTRIBUTES]
    changed = before.filter(F.col("old_time").isNull() | ~(same[0] & same[1] & same[2]))
    # Changes are few, so a window over a whole city holds little.
    until = F.lead("time").over(Window.partitionBy("city_id").orderBy("time"))
    return changed.select("city_id", F.col("time").alias("valid_from"), until.alias("valid_to"), *ATTRIBUTES)


def city_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated history of each city's reported name, country and UTC offset.

    Of several records of one city and time the last published one counts.
    """
    reports = common.observations(spark, tables_dir, extra=True).filter("city_id is not null").withColumnRenamed("offset_seconds", "utc_offset")
    last = first_by(reports, ["city_id", "time"], ("publish_time", "topic", "partition", "offset"), ATTRIBUTES, last=True)
    # The previous report is looked up in the same rows; decode the feed once.
    use_checkpoint_root(spark)
    return city_versions(last.checkpoint())


def grid_temperatures(daily: DataFrame, step: float, radius_km: float) -> DataFrame:
    """Temperatures at the grid points near ``daily(date, temperature, lat, lon)``.

    Points lie at all multiples of ``step`` degrees.  Each gets the mean of the
    cities within ``radius_km``, weighted by 1 / (1 + km squared).  A city names
    the points around it, so no point is compared with cities far away.
    """
    reach = radius_km / EARTH_RADIUS_KM
    lat, lon = F.radians("lat"), F.radians("lon")
    # How far east and west the circle around a city goes; around a pole, all the way.
    width = F.when(F.cos(lat) > np.sin(reach), F.degrees(F.asin(np.sin(reach) / F.cos(lat)))).otherwise(180.0)
    around = round(360 / step)
    # No more steps than the full circle has, or a point near a pole would come twice.
    steps = lambda low, high: F.explode(F.sequence(F.floor(low / step), F.least(F.ceil(high / step), F.floor(low / step) + around - 1)))
    height = float(np.degrees(reach))
    rows = daily.filter("abs(lat) <= 90 and abs(lon) <= 180").select("date", "temperature", "lat", "lon", width.alias("width"))
    rows = rows.withColumn("row", steps(F.greatest(F.lit(-90.0), F.col("lat") - height), F.least(F.lit(90.0), F.col("lat") + height)))
    rows = rows.withColumn("column", steps(F.col("lon") - F.col("width"), F.col("lon") + F.col("width")))
    at_lat, at_lon = F.col("row") * step, (F.pmod(F.col("column") + around // 2, F.lit(around)) - around // 2) * step
    points = rows.select("date", "temperature", "lat", "lon", at_lat.alias("at_lat"), at_lon.alias("at_lon")).filter("abs(at_lat) <= 90")
    a = F.pow(F.sin((F.radians("at_lat") - lat) / 2), 2) + F.cos(lat) * F.cos(F.radians("at_lat")) * F.pow(F.sin((F.radians("at_lon") - lon) / 2), 2)
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    weight = 1 / (1 + F.col("km") * F.col("km"))
    return points.withColumn("km", km).filter(F.col("km") <= radius_km).groupBy("date", F.col("at_lat").alias("lat"), F.col("at_lon").alias("lon")).agg(
        F.count(F.lit(1)).alias("cities"), (F.sum(weight * F.col("temperature")) / F.sum(weight)).alias("temperature")
    )


def daily_temperature_map(spark: SparkSession, tables_dir: str, step: float = 0.5, radius_km: float = 100.0) -> DataFrame:
    """Daily temperatures on a regular grid, from the cities near each point."""
    return grid_temperatures(daily_means(spark, tables_dir), step, radius_km)


def _date_values(pairs: pd.DataFrame, dates: pd.DataFrame) -> pd.DataFrame:
    """Least-squares value of every date of a country, zero on average over connected dates."""
    at = {date: n for n, date in enumerate(dates["date"])}
    normal = np.diag(dates["cities"].to_numpy(float))
    normal[pairs["date"].map(at), pairs["other"].map(at)] -= pairs["share"].to_numpy()
    # Only differences within a group of connected dates are determined; of all solutions this is the shortest one.
    value = np.linalg.lstsq(normal, dates["rest"].to_numpy(), rcond=1e-11)[0]
    return pd.DataFrame({"country": dates["country"], "date": dates["date"], "value": value})


def adjusted_means(daily: DataFrame) -> DataFrame:
    """Mean temperature of each city as if it had reported on every day, from
    ``daily(city_id, country, date, temperature)``.

    Every city and every date of a country has a value, and their sums fit the
    daily means with the least squared error.  Without the cities' values the
    equations hold one unknown per date, so a country's are as many as the days
    of the feed, however many cities it has; Spark sums them up, and one small
    task per country solves them.
    """
    use_checkpoint_root(daily.sparkSession)
    daily = daily.checkpoint()
    cities = daily.groupBy("country", "city_id").agg(F.count(F.lit(1)).alias("days"), F.avg("temperature").alias("mean"), F.collect_list("date").alias("dates"))
    pairs = cities.select("country", "days", F.explode("dates").alias("date"), "dates").select("country", "days", "date", F.explode("dates").alias("other"))
    # New names keep the columns apart from those of the other side, which come from the same rows.
    pairs = pairs.groupBy("country", "date", "other").agg(F.sum(1 / F.col("days"))).toDF("country", "date", "other", "share")
    rest = daily.join(cities.select("city_id", "mean"), "city_id").groupBy("country", "date").agg(
        F.count(F.lit(1)).alias("cities"), F.sum(F.col("temperature") - F.col("mean")).alias("rest")
    )
    values = pairs.groupBy("country").cogroup(rest.groupBy("country")).applyInPandas(_date_values, "country string, date date, value double")
    return daily.join(values, ["country", "date"]).groupBy("city_id", "country").agg(
        F.count(F.lit(1)).alias("days"), F.avg("temperature").alias("raw_temperature"), F.avg(F.col("temperature") - F.col("value")).alias("adjusted_temperature")
    )


def adjusted_city_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare cities fairly although each was polled on different days."""
    daily = daily_means(spark, tables_dir).filter("country is not null and abs(temperature) < double('infinity')")
    return adjusted_means(daily.select("city_id", "country", "date", "temperature"))
