"""One fact table for analysts from two databases that know cities by name only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.documents import MAX_TEXT_CHARS
from monsoon.functions.text import normalised_name
from monsoon.functions.times import micros_to_ntz, ntz_date, ntz_micros
from monsoon.operators.dedup import first_by
from monsoon.plans import common
from monsoon.plans.history import MEASURES, stored_measures
from monsoon.plans.stations import ATTRIBUTES, city_versions
from monsoon.session import new_work_dir, use_checkpoint_root
from monsoon.sources.tables import read_table
from monsoon.sources.targets import write_snapshot

STORED_CITY = ("region", "city_name", "country")


def history_city_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue entry of each city in the stored tables, if exactly one fits.

    Names are compared as far as the tables hold them, whatever their case,
    spacing and Unicode form; the country must be the entry's.
    """
    key = normalised_name(F.substring("name", 1, MAX_TEXT_CHARS)).alias("name_key")
    catalog = read_table(spark, tables_dir, "city_catalog", "city_id", "name", "country").dropna()
    codes = read_table(spark, tables_dir, "region_codes", "country_code", "country_name")
    entries = catalog.join(codes, F.col("country") == F.col("country_code")).select("city_id", key, F.col("country_name").alias("country"))
    named = entries.groupBy("name_key", "country").agg(F.count(F.lit(1)).alias("candidates"), F.min("city_id").alias("city_id"))
    cities = read_table(spark, tables_dir, "weather_history", *STORED_CITY).groupBy(*STORED_CITY).agg(F.count(F.lit(1)).alias("observations"))
    linked = cities.withColumn("name_key", normalised_name(F.substring("city_name", 1, MAX_TEXT_CHARS))).join(named, ["name_key", "country"], "left")
    return linked.select(
        *STORED_CITY, "observations", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("city_id")).alias("city_id")
    )


def build_warehouse(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write the tables ``facts``, ``cities`` (dated versions) and ``unlinked``
    (history rows without a catalogue city) below ``root`` as new snapshots;
    returns the facts.

    A fact is one observation of a city and time.  The last published message
    wins over others, and any message over a history row.  It names the city
    version that was valid then; facts from before the first version take that
    one.
    """
    use_checkpoint_root(spark)
    put = lambda rows, name: write_snapshot(rows, f"{root}/{name}")
    # The versions, and the facts themselves, come from the same decoded records.
    messages = common.observations(spark, tables_dir, extra=True).filter("city_id is not null").withColumnRenamed("offset_seconds", "utc_offset").checkpoint()
    published = ("publish_time", "topic", "partition", "offset")
    reports = first_by(messages, ["city_id", "time"], published, ["topic", *ATTRIBUTES, *MEASURES], last=True).checkpoint()
    versions = put(city_versions(reports.select("city_id", "time", *ATTRIBUTES)), "cities").select("city_id", "valid_from", "valid_to", "utc_offset")

    links = history_city_links(spark, tables_dir).select(*STORED_CITY, "city_id")
    history = read_table(spark, tables_dir, "weather_history", "id", *STORED_CITY, "time", *MEASURES).join(links, list(STORED_CITY)).checkpoint()
    put(history.filter("city_id is null").drop("city_id"), "unlinked")
    stored = first_by(history.filter("city_id is not null"), ["city_id", "time"], ["id"], MEASURES).withColumn("source", F.lit("history"))
    fresh = stored_measures(reports.select("city_id", "time", "topic", *MEASURES), "topic").drop("topic").withColumn("source", F.lit("message"))
    # "message" comes after "history" in order and so wins.
    facts = first_by(stored.unionByName(fresh), ["city_id", "time"], ["source"], [*MEASURES, "source"], last=True)

    first = versions.groupBy("city_id").agg(F.min("valid_from").alias("first"))
    spans = versions.join(first, "city_id").withColumn("begins", F.when(F.col("valid_from") > F.col("first"), F.col("valid_from")))
    # Versions of a city neither overlap nor leave gaps, so a fact finds one at most.
    f, v = facts.alias("f"), spans.alias("v")
    valid = (F.col("f.city_id") == F.col("v.city_id")) & (F.coalesce("v.begins", "f.time") <= F.col("f.time")) & (F.col("f.time") < F.coalesce("v.valid_to", F.expr("f.time + INTERVAL 1 SECOND")))
    local = micros_to_ntz(ntz_micros(F.col("f.time")) + F.col("v.utc_offset") * F.lit(1_000_000).cast("bigint"))
    placed = f.join(v, valid, "left").select("f.city_id", "f.time", F.col("v.valid_from").alias("version_from"), ntz_date(local).alias("local_date"), *MEASURES, "source")
    return put(placed, "facts")


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history and feed in one fact table, built in a fresh folder."""
    return build_warehouse(spark, tables_dir, new_work_dir(spark, "warehouse"))
