"""Stateful and monitoring stream jobs over the topic log.

Every job takes a stream of topic records and returns a started
``StreamingQuery``; each keeps its progress (and state) in its own
checkpoint, and each sink is idempotent per batch id, so a stop, restart or
replay never changes the final result.  For long-running deployments with
much state, run them with the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from monsoon.functions.times import instant_to_utc_ntz, ntz_hour, ntz_micros
from monsoon.operators.feed import OBSERVATION_KEY, decode_records, subscribed, valid
from monsoon.plans.common import finite
from monsoon.operators.dedup import first_by
from monsoon.plans.history import message_candidates, stored_measures
from monsoon.sources import targets

MEASURES = ("temperature", "humidity", "wind_speed")


def _trigger(writer, available_now: bool, every: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def _valid_observations(records: DataFrame, regions) -> DataFrame:
    return valid(decode_records(subscribed(records), regions))


def start_dedup(records: DataFrame, regions, sink: str, checkpoint: str, available_now=False, every="10 seconds") -> StreamingQuery:
    """Append each (topic, city_name, country, time) once, however often and
    in whichever batch it is delivered.  Seen keys are kept in checkpointed
    state; the Parquet sink commits each batch exactly once."""
    obs = _valid_observations(records, regions)
    firsts = obs.dropDuplicates(list(OBSERVATION_KEY)).select(*OBSERVATION_KEY, *MEASURES)
    writer = (firsts.writeStream.format("parquet").outputMode("append").queryName("dedup_observations")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, every).start()


CURRENT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("source", T.StringType()),
    # Tie-breakers of the winning candidate, kept so later merges stay exact.
    T.StructField("_is_msg", T.BooleanType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.LongType()),
])


CITY = ("target", "city_name", "country")
CURRENT_BUCKETS = 64


def city_bucket(buckets: int):
    """Hash bucket of a city in the current-weather table."""
    return F.pmod(F.xxhash64(*CITY), F.lit(buckets)).cast("int")


def latest_per_city_full(candidates: DataFrame) -> DataFrame:
    """Per city the latest candidate, keeping its tie-breakers."""
    return first_by(
        candidates, CITY,
        ("time", "_is_msg", "publish_time", "partition", "offset", "id"),
        ("time", *MEASURES, "source", "_is_msg", "publish_time", "partition", "offset", "id"), last=True,
    )


def _current_rows(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CURRENT_SCHEMA.fields])


def seed_current(history_candidates: DataFrame, path: str, buckets: int = CURRENT_BUCKETS) -> None:
    """Version -1 of every bucket of the current table: the latest stored row per city."""
    rows = _current_rows(latest_per_city_full(history_candidates)).withColumn("bucket", city_bucket(buckets))
    targets.write_bucket_versions(rows, path, -1, list(range(buckets)))


def merge_current_batch(batch: DataFrame, batch_id: int, path: str, buckets: int = CURRENT_BUCKETS) -> None:
    """Merge one micro-batch of decoded records into the current table: cities
    with a newer observation are updated, new cities inserted.  Only the
    hash buckets of the cities in the batch are read and rewritten."""
    spark = batch.sparkSession
    rows = stored_measures(
        batch.filter(F.col("reason").isNull()).select(
            F.col("topic").alias("target"), "publish_time", "partition", "offset", "city_name", "country", "time", *MEASURES
        ),
        "target",
    )
    fresh = message_candidates(rows).withColumn("bucket", city_bucket(buckets)).persist()
    try:
        # At most `buckets` numbers reach the Spark driver.
        touched = [r[0] for r in fresh.select("bucket").distinct().collect()]
        if not touched:
            return
        versions = targets.bucket_versions_before(spark, path, batch_id).filter(F.col("bucket").isin(*touched))
        current = targets.read_bucket_versions(spark, path, CURRENT_SCHEMA, versions).drop("version")
        merged = latest_per_city_full(current.drop("bucket").unionByName(fresh.drop("bucket")))
        out = _current_rows(merged).withColumn("bucket", city_bucket(buckets))
        targets.write_bucket_versions(out, path, batch_id, touched)
    finally:
        fresh.unpersist()


def start_current_weather(records: DataFrame, regions, path: str, checkpoint: str, available_now=False, every="10 seconds") -> StreamingQuery:
    """Keep ``path`` (seeded with :func:`seed_current`) holding one row per
    city, merged from each micro-batch."""
    decoded = decode_records(subscribed(records), regions)

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        merge_current_batch(batch_df, batch_id, path)

    writer = (decoded.writeStream.foreachBatch(merge).outputMode("append").queryName("current_weather")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, every).start()


def upsert_current(decoded: DataFrame, path: str) -> None:
    """Merge decoded records into the current table in one batch run."""
    spark = decoded.sparkSession
    last = targets.bucket_versions_before(spark, path, 1 << 62).agg(F.max("version")).first()[0]
    merge_current_batch(decoded, last + 1, path)


def read_current(spark, path: str) -> DataFrame:
    """The current-weather table: the newest version of every bucket."""
    versions = targets.bucket_versions_before(spark, path, 1 << 62)
    return targets.read_bucket_versions(spark, path, CURRENT_SCHEMA, versions).select(
        "target", "city_name", "country", "time", *MEASURES, "source"
    )


STATS_KEY = ("topic", "country", "hour")


def start_hourly_country_stats(records: DataFrame, regions, path: str, checkpoint: str, available_now=False, every="10 seconds") -> StreamingQuery:
    """Stateful hourly record count and mean temperature per country.  Each
    micro-batch emits the groups it changed (update mode) into
    ``path/batch_id=<n>``; the current value of a group is its newest update."""
    obs = _valid_observations(records, regions)
    agg = obs.groupBy("topic", "country", ntz_hour(F.col("time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.avg(finite("temperature")).alias("avg_temperature")
    )

    def emit(batch_df: DataFrame, batch_id: int) -> None:
        targets.write_batch(batch_df, path, batch_id)

    writer = (agg.writeStream.foreachBatch(emit).outputMode("update").queryName("hourly_country_stats")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, every).start()


def read_hourly_country_stats(spark, path: str) -> DataFrame:
    """Current value of every group: its newest update."""
    schema = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("hour", T.TimestampNTZType()), T.StructField("records", T.LongType()),
        T.StructField("avg_temperature", T.DoubleType()),
    ])
    updates = targets.read_table_rows(spark, path, schema)
    return first_by(updates, STATS_KEY, ("batch_id",), ("records", "avg_temperature"), last=True)


def start_windowed_city_stats(
    records: DataFrame, regions, sink: str, checkpoint: str, lateness: str = "2 hours",
    available_now=False, every="10 seconds",
) -> StreamingQuery:
    """Hourly per-city aggregates in event time.  A window is emitted once,
    when the watermark (newest event time minus ``lateness``) passes its end;
    records arriving after that are dropped and their window state purged."""
    obs = _valid_observations(records, regions).withColumn("event_time", F.timestamp_micros(ntz_micros(F.col("time"))))
    t = finite("temperature")
    agg = (
        obs.withWatermark("event_time", lateness)
        .groupBy("topic", "city_name", "country", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("records"), F.avg(t).alias("avg_temperature"),
             F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"))
        .select("topic", "city_name", "country",
                instant_to_utc_ntz(F.col("w.start")).alias("window_start"),
                instant_to_utc_ntz(F.col("w.end")).alias("window_end"),
                "records", "avg_temperature", "min_temperature", "max_temperature")
    )
    writer = (agg.writeStream.format("parquet").outputMode("append").queryName("windowed_city_stats")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, every).start()


ALERT_SCHEMA = "batch_id bigint, topic string, records bigint, rejected bigint, rejected_share double, alert boolean"


def start_rejects_alert(
    records: DataFrame, regions, path: str, checkpoint: str, limit: float = 0.05,
    on_alert: Callable[[list], None] | None = None, available_now=False, every="10 seconds",
) -> StreamingQuery:
    """Per micro-batch and topic: records, quarantined records and their share;
    ``alert`` is true when the share passes ``limit``, and ``on_alert`` is
    called with the alerting rows (a handful per batch)."""
    decoded = decode_records(subscribed(records), regions)

    def check(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("topic").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
        )
        rows = counts.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "topic", "records", "rejected",
            (F.col("rejected") / F.col("records")).alias("rejected_share"),
        ).withColumn("alert", F.col("rejected_share") > F.lit(limit))
        rows = rows.persist()
        try:
            targets.write_batch(rows.drop("batch_id"), path, batch_id)
            if on_alert is not None:
                alerts = rows.filter("alert").collect()
                if alerts:
                    on_alert(alerts)
        finally:
            rows.unpersist()

    writer = (decoded.writeStream.foreachBatch(check).outputMode("append").queryName("rejects_alert")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, every).start()
