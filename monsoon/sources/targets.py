"""File-based regional target tables.

A target table is a folder:

* ``data/batch_id=<n>/`` -- rows written by micro-batch or load ``n``.  A
  batch overwrites only its own partition (dynamic partition overwrite), so
  a batch replayed after a failure replaces its output instead of adding to
  it.
* ``_ids/batch_id=<n>/`` -- one row per batch: the last id it used.  The next
  batch's ids continue after the largest ``last_id`` of earlier batches,
  found without scanning the table itself.  Creating the table writes the
  seed row (batch -1, the id before the first); its presence is what "the
  table exists" means.

The same layout holds the quarantine of rejected records.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([T.StructField("last_id", T.LongType()), T.StructField("batch_id", T.LongType())])
SEED_BATCH = -1


class TableMissing(RuntimeError):
    """The target table was never created."""


class RowMissing(RuntimeError):
    """An expected row is not in the target table."""


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.parquet(f"{path}/data").isEmpty()
    except AnalysisException:
        return False


def create_table(spark: SparkSession, path: str, schema: T.StructType | None = None, seed_last_id: int = 0) -> None:
    """Declare an empty table whose ids will start after ``seed_last_id``.  Rows
    and ledger of a table that exists are emptied, so no old id comes twice."""
    if schema is not None and _has_rows(spark, path):
        empty = spark.createDataFrame([], _with_batch(schema)).write.mode("overwrite").option("partitionOverwriteMode", "static")
        empty.partitionBy("batch_id").parquet(f"{path}/data")
    seed = spark.createDataFrame([(int(seed_last_id), SEED_BATCH)], LEDGER_SCHEMA)
    seed.coalesce(1).write.mode("overwrite").partitionBy("batch_id").parquet(f"{path}/_ids")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the table was created (its ledger seed exists)."""
    try:
        spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/_ids").filter(F.col("batch_id") == SEED_BATCH).limit(1).collect()
        return True
    except AnalysisException:
        return False


def require_table(spark: SparkSession, path: str) -> None:
    """Raise :class:`TableMissing` unless the table exists."""
    if not table_exists(spark, path):
        raise TableMissing(f"target table {path} does not exist; create it before loading")


def writer_batch(writer: str, batch_id: int) -> int:
    """Number of a writer's batch in a table that several writers load.

    The upper half tells writers apart, so one never replaces another's rows;
    a replay of a writer's batch still replaces only itself.
    """
    return (zlib.crc32(writer.encode()) >> 1) + 1 << 32 | batch_id


def last_id_before(spark: SparkSession, path: str, batch_id: int) -> int:
    """Largest id used by other writers and by this writer's earlier batches (the seed when none)."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/_ids")
    others = F.shiftright("batch_id", 32) != batch_id >> 32
    value = ledger.filter(others | (F.col("batch_id") < F.lit(batch_id))).agg(F.max("last_id")).first()[0]
    return int(value or 0)


def write_batch(df: DataFrame, path: str, batch_id: int | Column, replace: bool = False) -> None:
    """Replace batch ``batch_id``'s rows with ``df`` (with ``replace``, the
    whole table's rows).  A column as ``batch_id`` deals the rows out to
    several batches, which are all replaced."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    mode = "static" if replace else "dynamic"
    (out.write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("batch_id").parquet(f"{path}/data"))


def record_last_id(spark: SparkSession, path: str, batch_id: int, last_id: int) -> None:
    """Record the last id batch ``batch_id`` used (replacing a replay's entry)."""
    row = spark.createDataFrame([(int(last_id), int(batch_id))], LEDGER_SCHEMA)
    (row.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{path}/_ids"))


def read_table_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a target table (in the given schema), with the batch that wrote them."""
    full = _with_batch(schema)
    try:
        return spark.read.schema(full).option("basePath", f"{path}/data").parquet(f"{path}/data")
    except AnalysisException:
        return spark.createDataFrame([], full)


# Bucketed versioned tables: a whole-table state split into hash buckets, so
# a batch rewrites only the buckets it touches.  Bucket ``b`` at version ``n``
# lives in ``data/bucket=<b>/version=<n>``; ``_versions`` lists (bucket,
# version) pairs.  The state of a bucket is its newest version; a batch
# builds on versions below its own number, so a replay rebuilds the same
# version.

BUCKET_VERSION_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())])


def bucket_versions_before(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Newest version below ``version`` of every bucket (one row per bucket)."""
    try:
        ledger = spark.read.schema(BUCKET_VERSION_SCHEMA).parquet(f"{path}/_versions")
    except AnalysisException:
        return spark.createDataFrame([], BUCKET_VERSION_SCHEMA)
    return ledger.filter(F.col("version") < F.lit(version)).groupBy("bucket").agg(F.max("version").alias("version"))


def read_bucket_versions(spark: SparkSession, path: str, schema: T.StructType, versions: DataFrame) -> DataFrame:
    """Rows of the given (bucket, version) pairs.  ``versions`` has at most one
    row per bucket, so broadcasting it is bounded by the bucket count; the
    join on partition columns prunes the other partitions."""
    full = T.StructType(list(schema.fields) + list(BUCKET_VERSION_SCHEMA.fields))
    try:
        data = spark.read.schema(full).option("basePath", f"{path}/data").parquet(f"{path}/data")
    except AnalysisException:
        return spark.createDataFrame([], full)
    return data.join(F.broadcast(versions), ["bucket", "version"])


def write_bucket_versions(df: DataFrame, path: str, version: int, buckets: list[int]) -> None:
    """Write ``df`` (with a ``bucket`` column) as version ``version`` of the
    listed buckets, replacing only those partitions, then record them."""
    spark = df.sparkSession
    # Few files a bucket, however many tasks made its rows.
    (df.withColumn("version", F.lit(version).cast("bigint")).hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "version").parquet(f"{path}/data"))
    marks = spark.createDataFrame([(int(b), int(version)) for b in buckets], BUCKET_VERSION_SCHEMA)
    (marks.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(f"{path}/_versions"))


# Snapshot tables: a job that rewrites a whole table puts it into a new folder
# beside the old one and then names it in the ledger.  Readers see the old rows
# until the new ones are complete, and a failed rewrite changes nothing.

SNAPSHOT_SCHEMA = "version bigint, folder string"


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        ledger = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{path}/_snapshots")
    except AnalysisException:
        return None
    newest = ledger.agg(F.max(F.struct("version", "folder"))).first()[0]
    return newest and (newest["version"], newest["folder"])


def snapshot_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete snapshot, None when there is none."""
    newest = _newest_snapshot(spark, path)
    return newest and newest[0]


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest snapshot of the table at ``path``."""
    newest = _newest_snapshot(spark, path)
    if newest is None:
        raise TableMissing(f"{path} holds no table")
    return spark.read.parquet(f"{path}/{newest[1]}")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df``, which may be read from it; returns
    the stored rows.  Nothing is overwritten, not even what a failed run left."""
    spark = df.sparkSession
    newest = _newest_snapshot(spark, path)
    version = newest[0] + 1 if newest else 0
    folder = f"snapshot-{version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(version, folder)], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_snapshots")
    return spark.read.parquet(f"{path}/{folder}")
