"""Configured countries, their display names and their regional topics.

The region table (``country_code, country_name, topic``) is configuration:
a handful of rows that does not grow with the data.  Jobs turn it into a
map literal so the lookup stays inside whole-stage code generation instead
of becoming a join.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOUTHEAST_ASIA = "southeast_asia"
EAST_ASIA = "east_asia"
SUBSCRIBED_TOPICS = (SOUTHEAST_ASIA, EAST_ASIA)

# The 14 configured countries: ISO-2 code, stored country name, topic.
DEFAULT_REGIONS = (
    ("VN", "Vietnam", SOUTHEAST_ASIA),
    ("LA", "Laos", SOUTHEAST_ASIA),
    ("TH", "Thailand", SOUTHEAST_ASIA),
    ("KH", "Cambodia", SOUTHEAST_ASIA),
    ("MY", "Malaysia", SOUTHEAST_ASIA),
    ("SG", "Singapore", SOUTHEAST_ASIA),
    ("PH", "Philippines", SOUTHEAST_ASIA),
    ("ID", "Indonesia", SOUTHEAST_ASIA),
    ("CN", "China", EAST_ASIA),
    ("JP", "Japan", EAST_ASIA),
    ("KR", "South Korea", EAST_ASIA),
    ("TW", "Taiwan", EAST_ASIA),
    ("HK", "Hong Kong", EAST_ASIA),
    ("MO", "Macau", EAST_ASIA),
)

REGION_SCHEMA = "country_code string, country_name string, topic string"

# A map of more codes than there are countries goes into the plan as one constant.
INLINE_CODES = 1_000


def default_regions(spark: SparkSession) -> DataFrame:
    """The 14 configured countries as a region table."""
    return spark.createDataFrame(list(DEFAULT_REGIONS), REGION_SCHEMA)


def collect_regions(regions: DataFrame) -> list[tuple[str, str, str]]:
    """Rows of a region table: one per country code."""
    return [tuple(r) for r in regions.select("country_code", "country_name", "topic").collect()]


def _map_literal(pairs: dict[str, str]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    if len(pairs) > INLINE_CODES:
        return F.from_json(F.lit(json.dumps(pairs)), "map<string,string>")
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def name_map(rows: list[tuple[str, str, str]]) -> Column:
    """Map literal code -> country name."""
    return _map_literal({code: name for code, name, _ in rows})


def topic_map(rows: list[tuple[str, str, str]]) -> Column:
    """Map literal code -> topic."""
    return _map_literal({code: topic for code, _, topic in rows})


def country_name(code: Column, names: Column) -> Column:
    """Country name of an exactly equal (case-sensitive) code; any other value,
    NULL included, passes through unchanged."""
    return F.coalesce(F.try_element_at(names, code), code)


def code_topic(code: Column, topics: Column) -> Column:
    """Topic of an exactly equal code, NULL for any other value."""
    return F.try_element_at(topics, code)
