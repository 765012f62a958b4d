"""Reading the input tables of a deployment.

A deployment keeps one Parquet dataset per table under a common folder
(``<tables_dir>/<name>.parquet``).  Reads name their columns so that only
those columns leave the scan.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read a table, keeping only ``columns`` when given (pruned at the scan)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, floor: int | None = None) -> DataFrame:
    """Spread a scan that would keep most cores idle.

    A table that arrives in at least a quarter as many splits as the cluster
    has cores is returned unchanged (no shuffle: spreading it could at most
    quadruple the speed of the work after the scan, at the price of moving
    every row).  A table stored as one or a few big row groups is round-robin
    repartitioned so that costly per-row work after the scan (JSON parsing)
    uses every core.
    """
    spark = df.sparkSession
    try:
        floor = floor or spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError, PySparkException):
        # Sessions without RDD access (Spark Connect) keep the source's splits.
        return df
    if splits * 4 <= floor:
        return df.repartition(floor)
    return df
