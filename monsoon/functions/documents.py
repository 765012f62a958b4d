"""Weather documents: the fixed schema, parsing, flattening and conversion.

A record's value is the API's current-weather response as UTF-8 JSON.  The
stored row takes six leaves of it:

======================  ============  ===================================
document path           parsed as     stored column
======================  ============  ===================================
``name``                string        ``city_name``
``sys.country``         string        ``country`` (code -> name)
``dt``                  int seconds   ``time`` (zone-less UTC wall time)
``main.temp``           double K      ``temperature`` (deg C, 2 places)
``main.humidity``       int %         ``humidity``
``wind.speed``          double m/s    ``wind_speed``
======================  ============  ===================================

Parsing is permissive: unknown fields are ignored, a missing or wrongly typed
field becomes NULL while the others are kept, and an unparsable, empty or
NULL document gives NULL in every field.  No record is ever dropped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.regions import country_name
from monsoon.functions.times import epoch_seconds_to_ntz


def document_schema(dt_type: T.DataType = T.IntegerType(), humidity_type: T.DataType = T.IntegerType()) -> T.StructType:
    """The six-leaf document schema; the wide variant reads ``dt`` as 64-bit and
    ``humidity`` as a double so that such values are kept instead of NULL."""
    return T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("dt", dt_type),
        T.StructField("main", T.StructType([
            T.StructField("temp", T.DoubleType()),
            T.StructField("humidity", humidity_type),
        ])),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    ])


DOCUMENT_SCHEMA = document_schema()
WIDE_DOCUMENT_SCHEMA = document_schema(T.LongType(), T.DoubleType())

# Extra top-level fields some jobs read: the catalogue city id and the
# station's UTC offset in seconds.
LOCATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timezone", T.IntegerType()),
])

# Strings that Spark reads as an infinite number, besides "Infinity" and "-Infinity".
OTHER_INFINITIES = r'"(temp|speed|humidity|lat|lon)"\s*:\s*"(?:[+-]?INF|\+Infinity)"'

KELVIN_OFFSET = 273.15
MAX_TEXT_CHARS = 100

# Reject reasons, in the order they are tested.
REJECT_REASONS = (
    "null_city_name",
    "null_country",
    "null_time",
    "city_name_too_long",
    "country_too_long",
)


def value_text(value: Column) -> Column:
    """Message bytes as text.  A cast, not ``decode``: bad UTF-8 must not fail the batch."""
    return value.cast("string")


def parse_document(text: Column, schema: T.StructType = DOCUMENT_SCHEMA) -> Column:
    """Parse document text against ``schema`` (permissive: bad fields become NULL).

    The document is read as the only element of an array inside an object, so
    that text or a bracket after its end makes it unparsable.  The strings
    ``"NaN"``, ``"Infinity"`` and ``"-Infinity"`` give that value in a double
    field; other strings, such as ``"INF"`` or ``"300.0"``, give NULL.
    """
    clean = F.when(text.contains("INF") | text.contains("+Inf"), F.regexp_replace(text, OTHER_INFINITIES, '"$1":""')).otherwise(text)
    around = T.StructType([T.StructField("documents", T.ArrayType(schema))])
    return F.get(F.from_json(F.concat(F.lit('{"documents":['), clean, F.lit("]}")), around)["documents"], F.lit(0))


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Subtract 273.15 in doubles and round half up to two places; NULL and NaN pass."""
    return F.round(kelvin - F.lit(KELVIN_OFFSET), 2)


def flatten_document(doc: Column, names: Column) -> list[Column]:
    """The six stored columns of a parsed document."""
    return [
        doc["name"].alias("city_name"),
        country_name(doc["sys"]["country"], names).alias("country"),
        epoch_seconds_to_ntz(doc["dt"]).alias("time"),
        kelvin_to_celsius(doc["main"]["temp"]).alias("temperature"),
        doc["main"]["humidity"].alias("humidity"),
        doc["wind"]["speed"].alias("wind_speed"),
    ]


def reject_reason(city_name: Column, country: Column, time: Column) -> Column:
    """First constraint of the target tables that a row breaks, NULL when none.

    City and country are ``NOT NULL`` and at most 100 characters (characters,
    not bytes); the time is ``NOT NULL``.
    """
    return (
        F.when(city_name.isNull(), F.lit("null_city_name"))
        .when(country.isNull(), F.lit("null_country"))
        .when(time.isNull(), F.lit("null_time"))
        .when(F.char_length(city_name) > MAX_TEXT_CHARS, F.lit("city_name_too_long"))
        .when(F.char_length(country) > MAX_TEXT_CHARS, F.lit("country_too_long"))
    )


def encode_json(document: Column) -> Column:
    """A struct serialised as UTF-8 JSON bytes.  Non-ASCII text is written as
    is (not escaped) and NULL fields are written as ``null``."""
    return F.to_json(document, {"ignoreNullFields": "false"}).cast("binary")
