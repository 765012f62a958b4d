"""Source and sink options, the offline topic log and the target tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from monsoon.sources import jdbc, targets


def test_jdbc_profiles():
    assert jdbc.MYSQL.url("db", 3306, "southeast_asia") == "jdbc:mysql://db:3306/southeast_asia"
    assert jdbc.POSTGRESQL.url("db", 5432, "east_asia") == "jdbc:postgresql://db:5432/east_asia"
    opts = jdbc.append_options(jdbc.MYSQL, "jdbc:mysql://db:3306/x", "weather_data", "u", "p")
    assert opts["driver"] == "com.mysql.cj.jdbc.Driver"
    assert opts["batchsize"] == "500" and opts["numPartitions"] == "2"
    assert "VARCHAR(100)" in opts["createTableColumnTypes"]
    assert "RESTART IDENTITY" in jdbc.POSTGRESQL.reset_statement
    assert jdbc.REGION_DATABASES["southeast_asia"][1].measure_type.simpleString() == "float"
    assert jdbc.REGION_DATABASES["east_asia"][1].measure_type.simpleString() == "double"


def test_target_batches_replace_themselves(spark):
    from pyspark.sql import types as T

    path = os.path.join(tempfile.mkdtemp(prefix="run-target-"), "t")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    assert not targets.table_exists(spark, path)
    with pytest.raises(targets.TableMissing):
        targets.require_table(spark, path)
    targets.create_table(spark, path, schema, seed_last_id=10)
    assert targets.table_exists(spark, path)
    assert targets.read_table_rows(spark, path, schema).count() == 0
    assert targets.last_id_before(spark, path, 0) == 10
    batch = spark.createDataFrame([(11, "a"), (12, "b")], schema)
    targets.write_batch(batch, path, 0)
    targets.record_last_id(spark, path, 0, 12)
    targets.write_batch(batch, path, 0)  # a replay of batch 0
    targets.record_last_id(spark, path, 0, 12)
    assert targets.read_table_rows(spark, path, schema).count() == 2
    assert targets.last_id_before(spark, path, 1) == 12
    assert targets.last_id_before(spark, path, 0) == 10
    targets.write_batch(spark.createDataFrame([(13, "c")], schema), path, 1)
    assert sorted(r["id"] for r in targets.read_table_rows(spark, path, schema).collect()) == [11, 12, 13]
    assert targets.read_table_rows(spark, path, schema).filter(F.col("batch_id") == 1).count() == 1


def test_catalog_json_array(spark):
    from monsoon.operators.extract import catalog_entries
    from monsoon.sources.catalog import read_catalog_json

    folder = tempfile.mkdtemp(prefix="run-catalog-")
    # A made-up catalogue: repeated names, a missing country, a missing name, extra fields.
    text = """[
      {"id": 1, "name": "Hà Nội", "country": "VN", "coord": {"lon": 105.8, "lat": 21.0}, "extra": 1},
      {"id": 2, "name": "Hà Nội", "country": "VN"},
      {"id": 3, "name": "Nowhere"},
      {"id": 4, "country": "JP"},
      {"id": 5, "name": "Beijing", "country": "CN", "state": "BJ"}
    ]"""
    with open(os.path.join(folder, "city.list.json"), "w", encoding="utf-8") as f:
        f.write(text)
    df = read_catalog_json(spark, folder)
    assert df.count() == 5
    rows = catalog_entries(df).orderBy("city_id").collect()
    assert [(r["city_id"], r["name"], r["country"]) for r in rows] == [(1, "Hà Nội", "VN"), (2, "Hà Nội", "VN"), (5, "Beijing", "CN")]


def test_encode_json_keeps_text_and_nulls(spark):
    from monsoon.functions.documents import encode_json

    df = spark.createDataFrame([("Hà Nội", None, 303.65)], "name string, country string, temp double")
    out = df.select(encode_json(F.struct("name", "country", "temp")).alias("v")).first()["v"]
    assert bytes(out).decode("utf-8") == '{"name":"Hà Nội","country":null,"temp":303.65}'


def test_jdbc_reset_options():
    opts = jdbc.reset_options(jdbc.POSTGRESQL, "jdbc:postgresql://db:5432/east_asia", "weather_data", "u", "p")
    assert opts["sessionInitStatement"] == "TRUNCATE TABLE weather_data RESTART IDENTITY"
    assert "dbtable" not in opts and opts["query"].startswith("SELECT")
    assert jdbc.reset_options(jdbc.MYSQL, "jdbc:mysql://db/x", "weather_data", "u", "p")["sessionInitStatement"] == "TRUNCATE TABLE weather_data"
