"""Record-level jobs over the topic log: decoding, quarantine, monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.documents import REJECT_REASONS, WIDE_DOCUMENT_SCHEMA
from monsoon.functions.regions import SUBSCRIBED_TOPICS, code_topic, topic_map
from monsoon.functions.times import instant_hour_utc, ntz_micros, ntz_date
from monsoon.operators.feed import OBSERVATION_COLUMNS, subscribed, valid
from monsoon.plans import common
from monsoon.sources.tables import read_table

DECODED_COLUMNS = ("topic", "partition", "offset", "publish_time", *OBSERVATION_COLUMNS, "reason")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscribed record parsed against the fixed document schema,
    flattened, converted, and marked with the reason it would be rejected."""
    return common.decoded(spark, tables_dir).select(*DECODED_COLUMNS)


def decode_messages_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`decode_messages`, with ``dt`` read as 64-bit and humidity as a
    double, so decimal humidity and times after 2038 are kept."""
    return common.decoded(spark, tables_dir, schema=WIDE_DOCUMENT_SCHEMA).select(*DECODED_COLUMNS)


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every subscribed record the target tables would refuse,
    with its reason and raw text."""
    d = common.decoded(spark, tables_dir, keep_raw=True)
    return d.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "publish_time", "reason", "raw")


def dedup_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, city_name, country, time) from the first published
    copy, with the number of valid copies delivered."""
    return common.deduplicated(spark, tables_dir)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscribed topic: records, records without any parsed field, one
    count per first reject reason, and valid records."""
    d = common.decoded(spark, tables_dir)
    all_null = ~F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(True)) for c in
                             ("city_name", "country", "time", "temperature", "humidity", "wind_speed")], F.lit(False))
    counts = d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(all_null).alias("no_fields"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS],
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
    topics = spark.createDataFrame([(t,) for t in SUBSCRIBED_TOPICS], "topic string")
    cols = ["records", "no_fields", *REJECT_REASONS, "valid"]
    return topics.join(F.broadcast(counts), "topic", "left").select(
        "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscribed topic: records, empty records, distinct non-empty values
    (as bytes) and records that repeat an earlier value byte for byte."""
    r = subscribed(common.records(spark, tables_dir)).select("topic", "value")
    empty = F.col("value").isNull() | (F.length("value") == 0)
    # Two-level aggregation: identical documents collapse map-side first, so a
    # document repeated many times never piles up in one task.
    per_value = r.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("topic").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(empty, F.col("n")).otherwise(0)).alias("empty"),
        F.count_if(~empty).alias("distinct_values"),
    )
    return counts.select(
        "topic", "records", "empty", "distinct_values",
        (F.col("records") - F.col("empty") - F.col("distinct_values")).alias("repeated"),
    )


def topic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, valid and rejected records per topic and UTC publish hour."""
    d = common.decoded(spark, tables_dir)
    return d.groupBy("topic", instant_hour_utc(F.col("publish_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def unmapped_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country codes of subscribed records that are not configured codes."""
    rows = common.region_rows(spark, tables_dir)
    codes = [c for c, _, _ in rows]
    d = common.decoded(spark, tables_dir, extra=True)
    return (
        d.filter(F.col("raw_code").isNotNull() & ~F.col("raw_code").isin(*codes))
        .groupBy("topic", F.col("raw_code"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNull()).alias("valid_records"))
    )


def region_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose raw country code is not mapped to the topic that
    delivered them (another region's code, or no configured code at all)."""
    rows = common.region_rows(spark, tables_dir)
    topics = topic_map(rows)
    d = valid(common.decoded(spark, tables_dir, extra=True))
    with_topic = d.withColumn("code_topic", code_topic(F.col("raw_code"), topics))
    return with_topic.filter(
        F.col("code_topic").isNull() | (F.col("code_topic") != F.col("topic"))
    ).select("topic", "partition", "offset", "city_name", "raw_code", "code_topic")


def measure_range_flags(
    spark: SparkSession,
    tables_dir: str,
    temperature_range: tuple[float, float] = (-90.0, 60.0),
    humidity_range: tuple[float, float] = (0.0, 100.0),
    wind_range: tuple[float, float] = (0.0, 120.0),
) -> DataFrame:
    """Valid records with a measure outside its plausible range (inclusive
    bounds; NaN counts as outside; NULL raises no flag)."""
    d = common.observations(spark, tables_dir)

    def outside(c, lo_hi, nan_bad=True):
        col = F.col(c)
        out = (col < F.lit(lo_hi[0])) | (col > F.lit(lo_hi[1]))
        if nan_bad:
            out = F.isnan(col) | out
        return F.coalesce(out, F.lit(False))

    flagged = d.select(
        "topic", "partition", "offset",
        outside("temperature", temperature_range).alias("bad_temperature"),
        outside("humidity", humidity_range, nan_bad=False).alias("bad_humidity"),
        outside("wind_speed", wind_range).alias("bad_wind"),
    )
    return flagged.filter(F.col("bad_temperature") | F.col("bad_humidity") | F.col("bad_wind"))


def observations_with_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records enriched with the catalogue city named by the document's
    ``id`` field, and its coordinates."""
    obs = common.observations(spark, tables_dir, extra=True).select("topic", "partition", "offset", "city_id")
    catalog = read_table(spark, tables_dir, "city_catalog", "city_id", "coord").select(
        "city_id", F.lit(True).alias("matched"), F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon")
    )
    # The catalogue grows with the number of cities, so it is not broadcast
    # blindly; AQE turns this into a broadcast join when it is small and
    # splits skewed keys (one very busy city) when it is not.
    joined = obs.join(catalog, "city_id", "left")
    return joined.select(
        "topic", "partition", "offset", "city_id",
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"), "lat", "lon",
    )


def local_time_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with local wall-clock time and date from the document's
    UTC offset; independent of the session time zone."""
    d = common.observations(spark, tables_dir, extra=True)
    local = F.timestamp_add("SECOND", F.col("offset_seconds"), F.col("time"))
    return d.select(
        "topic", "partition", "offset", "time", "offset_seconds",
        local.alias("local_time"), ntz_date(local).alias("local_date"),
    )


def lag_seconds(publish_time, time):
    """Publish instant minus observation time read as UTC, in whole seconds
    truncated toward zero."""
    return ((F.unix_micros(publish_time) - ntz_micros(time)) / F.lit(1_000_000)).cast("bigint")


def late_arrivals(spark: SparkSession, tables_dir: str, threshold: int = 3600) -> DataFrame:
    """Valid records published more than ``threshold`` seconds after they were observed."""
    d = common.observations(spark, tables_dir)
    out = d.select("topic", "partition", "offset", "time", "publish_time",
                   lag_seconds(F.col("publish_time"), F.col("time")).alias("lag_seconds"))
    return out.filter(F.col("lag_seconds") > F.lit(threshold))


def qa_sample_per_country(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """An independent Bernoulli sample of valid records for manual review;
    every country is sampled at the same rate."""
    d = common.observations(spark, tables_dir)
    return d.select(
        "topic", "partition", "offset", *OBSERVATION_COLUMNS
    ).sample(withReplacement=False, fraction=fraction, seed=seed)
