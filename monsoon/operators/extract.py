"""The extract side: catalogue, region assignment, request building and
classification of HTTP answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.functions.regions import topic_map

OUTCOMES = ("ok", "rate_limited", "http_error", "transport_error", "invalid_json")


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Catalogue entries the extract job can use: name and country both present.
    An unusable entry is skipped on its own; values are kept exactly as stored."""
    return catalog.filter(F.col("name").isNotNull() & F.col("country").isNotNull()).select("city_id", "name", "country")


def cities_of_country(entries: DataFrame, code: str) -> DataFrame:
    """Entries whose country equals ``code`` exactly (case-sensitive, untrimmed)."""
    return entries.filter(F.col("country") == F.lit(code)).select("city_id", "name")


def assign_region(entries: DataFrame, regions: list[tuple[str, str, str]]) -> DataFrame:
    """Pair each usable entry with the topic of its country's region.  The
    region table is inlined as a map literal, so this is a projection and a
    filter -- no join, no shuffle."""
    topic = F.try_element_at(topic_map(regions), F.col("country"))
    return entries.select("city_id", "name", "country", topic.alias("topic")).filter(F.col("topic").isNotNull())


def request_params(assigned: DataFrame) -> DataFrame:
    """Query parameters of each city's request: ``q = "<name>,<code>"`` and
    ``lang = "en"``.  The API key is added by the fetch task, never here."""
    return assigned.select(
        "city_id", "topic", F.concat(F.col("name"), F.lit(","), F.col("country")).alias("q"), F.lit("en").alias("lang")
    )


def is_json_value(text: Column) -> Column:
    """True when the text is one complete JSON value (white space around it allowed).

    The text is parsed as the first of two array elements; only a complete
    value leaves the second one where it belongs.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',"end-of-body"]')), "array<string>", options)
    return F.coalesce((F.size(parsed) == 2) & (parsed[1] == "end-of-body"), F.lit(False))


def fetch_outcome(status_code: Column, body: Column) -> Column:
    """What the extract job does with an answer: publish it (``ok``) or drop it
    and say why.  A 429 is reported and never retried."""
    return (
        F.when(status_code.isNull(), F.lit("transport_error"))
        .when(status_code == 429, F.lit("rate_limited"))
        .when(status_code >= 400, F.lit("http_error"))
        .when(is_json_value(body), F.lit("ok"))
        .otherwise(F.lit("invalid_json"))
    )


def distinct_requests(responses: DataFrame) -> DataFrame:
    """The fetch log is written at least once; rows sharing a request_id are
    copies.  One row per request_id."""
    return responses.dropDuplicates(["request_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per logged request with its ``outcome``.  It is found before
    copies are removed, so that bodies nobody asks for are never shuffled."""
    return distinct_requests(responses.withColumn("outcome", fetch_outcome(F.col("status_code"), F.col("body"))))
