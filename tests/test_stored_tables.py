"""Several writers on one stored table, complete JSON values, and cities with few observations."""

from __future__ import annotations

from pyspark.sql import functions as F
from monsoon.operators.extract import is_json_value


def test_complete_json_values(spark):
    # Bodies made up for this test.
    bodies = {
        '{"a":1}': True, ' {"a":1,"a":2} ': True, "12": True, '"x"': True, "[1,2]": True, "null": True,
        '{"a":1} junk': False, "12 34": False, "": False, '{"a":': False, "{'a':1}": False, "NaN": False, "<html></html>": False, "1,2": False,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_value(F.col("body")).alias("ok")).collect()
    assert {r["body"]: r["ok"] for r in rows} == bodies
