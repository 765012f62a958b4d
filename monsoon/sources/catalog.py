"""Reading and writing the city catalogue in its JSON form.

The fetch job's catalogue is a UTF-8 JSON array of city objects.  It is read
with the declared schema (no inference pass), as one multi-line document;
fields beyond the schema are ignored, and entries are filtered by
:func:`monsoon.operators.extract.catalog_entries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
])


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """City catalogue as ``city_id, name, state, country, coord``.  Each file
    under ``path`` is one JSON array (a multi-line document)."""
    df = spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).option("encoding", "UTF-8").json(path)
    return df.withColumnRenamed("id", "city_id")


def write_catalog_json(catalog: DataFrame, path: str) -> None:
    """Write ``catalog(city_id, name, country, coord, ...)`` to the new folder ``path``
    as one file with one JSON array, a line for each city.

    A JSON array is one document, so one task writes it, line by line."""
    fields = [f for f in ("name", "state", "country", "coord") if f in catalog.columns]
    city = F.to_json(F.struct(F.col("city_id").alias("id"), *fields), {"ignoreNullFields": "false"})
    first = catalog.agg(F.min("city_id")).first()[0]
    lines = catalog.select(F.lit(1).alias("part"), "city_id", F.concat(F.when(F.col("city_id") == first, "").otherwise(","), city).alias("value"))
    ends = catalog.sparkSession.createDataFrame([(0, None, "["), (2, None, "]")], lines.schema)
    whole = lines.unionByName(ends).coalesce(1).sortWithinPartitions("part", "city_id")
    whole.select("value").write.text(path)
