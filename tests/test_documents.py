"""Document parsing, conversion and validation on hand-built records."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from monsoon.functions.regions import DEFAULT_REGIONS, country_name, name_map
from monsoon.functions.times import epoch_seconds_to_ntz
from monsoon.operators.feed import decode_records

VALID = '{"name":"Hà Nội","sys":{"country":"VN"},"dt":1756548000,"main":{"temp":303.65,"humidity":70},"wind":{"speed":3.2}}'

# Each made-up document changes one thing in VALID.
CASES = [
    ("valid", VALID, ("Hà Nội", "Vietnam", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), None),
    ("extra field", VALID.replace('"name"', '"cod":200,"name"'), ("Hà Nội", "Vietnam", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), None),
    ("no wind", VALID.replace(',"wind":{"speed":3.2}', ""), ("Hà Nội", "Vietnam", datetime(2025, 8, 30, 10), 30.5, 70, None), None),
    ("decimal humidity", VALID.replace('"humidity":70', '"humidity":70.5'), ("Hà Nội", "Vietnam", datetime(2025, 8, 30, 10), 30.5, None, 3.2), None),
    ("integral decimal humidity", VALID.replace('"humidity":70', '"humidity":70.0'), ("Hà Nội", "Vietnam", datetime(2025, 8, 30, 10), 30.5, None, 3.2), None),
    ("string temp", VALID.replace("303.65", '"300.1"'), ("Hà Nội", "Vietnam", datetime(2025, 8, 30, 10), None, 70, 3.2), None),
    ("NaN temp", VALID.replace("303.65", "NaN"), ("Hà Nội", "Vietnam", datetime(2025, 8, 30, 10), math.nan, 70, 3.2), None),
    ("numeric name", VALID.replace('"Hà Nội"', "12"), ("12", "Vietnam", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), None),
    ("negative dt", VALID.replace("1756548000", "-1"), ("Hà Nội", "Vietnam", datetime(1969, 12, 31, 23, 59, 59), 30.5, 70, 3.2), None),
    ("dt beyond 32 bits", VALID.replace("1756548000", "2147483648"), ("Hà Nội", "Vietnam", None, 30.5, 70, 3.2), "null_time"),
    ("string dt", VALID.replace("1756548000", '"1756548000"'), ("Hà Nội", "Vietnam", None, 30.5, 70, 3.2), "null_time"),
    ("renamed name", VALID.replace('"name"', '"Name"'), (None, "Vietnam", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), "null_city_name"),
    ("lower-case code", VALID.replace('"VN"', '"vn"'), ("Hà Nội", "vn", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), None),
    ("unknown code", VALID.replace('"VN"', '"US"'), ("Hà Nội", "US", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), None),
    ("no country", VALID.replace('"sys":{"country":"VN"},', ""), ("Hà Nội", None, datetime(2025, 8, 30, 10), 30.5, 70, 3.2), "null_country"),
    ("long name", VALID.replace('"Hà Nội"', '"' + "x" * 101 + '"'), ("x" * 101, "Vietnam", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), "city_name_too_long"),
    ("100-char name", VALID.replace('"Hà Nội"', '"' + "ộ" * 100 + '"'), ("ộ" * 100, "Vietnam", datetime(2025, 8, 30, 10), 30.5, 70, 3.2), None),
    ("error document", '{"cod":"404","message":"city not found"}', (None,) * 6, "null_city_name"),
    ("empty object", "{}", (None,) * 6, "null_city_name"),
    ("truncated", VALID[:40], (None,) * 6, "null_city_name"),
    ("not json", "foo", (None,) * 6, "null_city_name"),
    ("json null", "null", (None,) * 6, "null_city_name"),
    ("inside an array", f"[{VALID}]", (None,) * 6, "null_city_name"),
    ("empty", "", (None,) * 6, "null_city_name"),
    ("null value", None, (None,) * 6, "null_city_name"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [("southeast_asia", 0, i, datetime(2026, 3, 1), None if doc is None else doc.encode()) for i, (_, doc, _, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    out = decode_records(records, list(DEFAULT_REGIONS)).collect()
    return {r["offset"]: r for r in out}


def _eq(a, b):
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    return a == b


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_document_case(decoded, i):
    _, _, want, reason = CASES[i]
    row = decoded[i]
    got = (row["city_name"], row["country"], row["time"], row["temperature"], row["humidity"], row["wind_speed"])
    assert all(_eq(g, w) for g, w in zip(got, want)), got
    assert row["reason"] == reason


def test_kelvin_rounding(spark):
    from monsoon.functions.documents import kelvin_to_celsius

    vals = [303.65, 273.15, 256.55, 0.0, None, 293.715]
    df = spark.createDataFrame([(v,) for v in vals], "k double")
    got = [r[0] for r in df.select(kelvin_to_celsius(F.col("k"))).collect()]
    assert got == [30.5, 0.0, -16.6, -273.15, None, 20.56]


def test_epoch_conversion_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(0,), (1756548000,), (2147483647,), (None,)], "s int")
            got = [r[0] for r in df.select(epoch_seconds_to_ntz(F.col("s"))).collect()]
            assert got == [datetime(1970, 1, 1), datetime(2025, 8, 30, 10), datetime(2038, 1, 19, 3, 14, 7), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_country_names(spark):
    df = spark.createDataFrame([("VN",), ("vn",), ("US",), ("",), (None,)], "c string")
    got = [r[0] for r in df.select(country_name(F.col("c"), name_map(list(DEFAULT_REGIONS)))).collect()]
    assert got == ["Vietnam", "vn", "US", "", None]


def test_only_complete_documents_and_real_numbers_are_read(spark):
    from pyspark.sql import functions as F

    from monsoon.functions.documents import parse_document

    # Made-up documents: text after the end, and measures written as strings.
    texts = ['{"name":"a"} junk', '{"name":"a"}}', '{"name":"a"}{"name":"b"}', "", None,
             '{"name":"NaN","main":{"temp":"300.0","humidity":7},"wind":{"speed":"INF"}}', '{"name":"a","main":{"temp":NaN}}',
             '{"main":{"temp":"NaN"},"wind":{"speed":"Infinity"}}', '{"main":{"temp":"+Infinity"},"wind":{"speed":"-Infinity"}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_document(F.col("t")).alias("d"))
    got = [r["d"] for r in df.orderBy("i").collect()]
    assert got[:5] == [None] * 5
    assert got[5]["name"] == "NaN" and got[5]["main"]["temp"] is None and got[5]["main"]["humidity"] == 7
    assert got[5]["wind"]["speed"] is None
    for row in got[6:8]:
        assert row["main"]["temp"] != row["main"]["temp"]
    assert got[7]["wind"]["speed"] == float("inf")
    assert got[8]["main"]["temp"] is None and got[8]["wind"]["speed"] == float("-inf")


def test_many_region_codes(spark):
    rows = [(f"code {i}", f'name "{i}"', "east_asia") for i in range(10_001)]
    df = spark.createDataFrame([("code 7",), ("code 10000",), ("VN",), (None,)], "c string")
    got = [r[0] for r in df.select(country_name(F.col("c"), name_map(rows))).collect()]
    assert got == ['name "7"', 'name "10000"', "VN", None]
