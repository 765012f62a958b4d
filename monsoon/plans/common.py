"""Inputs shared by the jobs: the topic log, the region table and the
decoded, validated and deduplicated observations derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.documents import DOCUMENT_SCHEMA
from monsoon.functions.regions import collect_regions
from monsoon.operators.dedup import first_by
from monsoon.operators.feed import OBSERVATION_KEY, decode_records, subscribed, valid
from monsoon.sources.tables import read_table, spread

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")
PUBLISH_ORDER = ("publish_time", "partition", "offset")
MEASURES = ("temperature", "humidity", "wind_speed")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log, spread over the cores when its files give few splits."""
    return spread(read_table(spark, tables_dir, "weather_messages", *RECORD_COLUMNS))


def region_rows(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, str]]:
    """The region table's rows (configuration: one per country)."""
    return collect_regions(read_table(spark, tables_dir, "region_codes"))


def decoded(spark: SparkSession, tables_dir: str, schema=DOCUMENT_SCHEMA, extra=False, keep_raw=False) -> DataFrame:
    """Every record of the subscribed topics, decoded, with its reject reason."""
    return decode_records(
        subscribed(records(spark, tables_dir)), region_rows(spark, tables_dir),
        schema=schema, extra=extra, keep_raw=keep_raw,
    )


def observations(spark: SparkSession, tables_dir: str, extra=False) -> DataFrame:
    """Valid records only (reason NULL), repeats kept."""
    return valid(decoded(spark, tables_dir, extra=extra))


def deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per (topic, city_name, country, time): the first
    published copy's measures, and the number of valid copies."""
    return first_by(observations(spark, tables_dir), OBSERVATION_KEY, PUBLISH_ORDER, MEASURES, count_as="copies")


def finite(c: str | Column) -> Column:
    """The value when it is neither NULL nor NaN, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
