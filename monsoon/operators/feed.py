"""Decoding the topic log into observation rows.

Input: records with the topic-log columns ``topic, partition, offset,
timestamp, value`` (Kafka's record layout).  Output: one row per record with
the parsed, flattened and converted observation and the reason the target
tables would refuse it (``reason`` NULL means valid).  Works unchanged on a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.documents import (
    DOCUMENT_SCHEMA,
    flatten_document,
    parse_document,
    reject_reason,
    value_text,
)
from monsoon.functions.regions import SUBSCRIBED_TOPICS, name_map

RECORD_KEY = ("topic", "partition", "offset")
OBSERVATION_COLUMNS = ("city_name", "country", "time", "temperature", "humidity", "wind_speed")
# A city is identified by what the stored row says about it.
CITY_KEY = ("topic", "city_name", "country")
OBSERVATION_KEY = ("topic", "city_name", "country", "time")


def subscribed(records: DataFrame, topics=SUBSCRIBED_TOPICS) -> DataFrame:
    """Records of the subscribed topics; the filter reaches the Parquet scan."""
    return records.filter(F.col("topic").isin(*topics))


def _with_extra_fields(schema: T.StructType, extra: bool) -> T.StructType:
    if not extra:
        return schema
    return T.StructType(list(schema.fields) + [
        T.StructField("id", T.LongType()),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
    ])


def decode_records(
    records: DataFrame,
    regions: list[tuple[str, str, str]],
    schema: T.StructType = DOCUMENT_SCHEMA,
    extra: bool = False,
    keep_raw: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Parse, flatten, convert and validate every record.

    ``extra`` adds the raw ``sys.country`` code (``raw_code``), the document's
    catalogue id (``city_id``), its UTC offset (``offset_seconds``) and the
    station coordinates it reports (``doc_lat``, ``doc_lon``).
    ``keep_raw`` adds the value as text (``raw``); ``carry`` passes input
    columns through unchanged.
    """
    names = name_map(regions)
    text = value_text(F.col("value"))
    parsed = records.select(
        *carry,
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("publish_time"),
        # The parsed document comes out of a one-element generator: filters on
        # its fields stay above it, so each document is parsed exactly once
        # instead of once per field a filter or projection mentions.
        F.explode(F.array(parse_document(text, _with_extra_fields(schema, extra)))).alias("_doc"),
        *([text.alias("raw")] if keep_raw else []),
    )
    doc = F.col("_doc")
    cols = [*carry, "topic", "partition", "offset", "publish_time", *flatten_document(doc, names)]
    if extra:
        cols += [
            doc["sys"]["country"].alias("raw_code"),
            doc["id"].alias("city_id"),
            doc["timezone"].alias("offset_seconds"),
            doc["coord"]["lat"].alias("doc_lat"),
            doc["coord"]["lon"].alias("doc_lon"),
        ]
    if keep_raw:
        cols.append("raw")
    flat = parsed.select(*cols)
    return flat.withColumn("reason", reject_reason(F.col("city_name"), F.col("country"), F.col("time")))


def valid(decoded: DataFrame) -> DataFrame:
    """Decoded records the target tables accept."""
    return decoded.filter(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Decoded records the target tables refuse (the quarantine)."""
    return decoded.filter(F.col("reason").isNotNull())
