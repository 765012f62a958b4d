"""Regional target tables on a database, through Spark's JDBC source.

Each region has a profile: the JDBC driver, the URL form, the column types
to create, and the statement that empties the table and restarts its id
counter.  Appends write in batches of 500 rows through at most two
connections (write tasks); the id column is generated by the database, so
it is left out of the written columns.  The driver jars must be on the
Spark classpath.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from monsoon.operators.contract import EAST_ASIA_TABLE, SOUTHEAST_ASIA_TABLE, STORED_COLUMNS, TableProfile, conform_types

BATCH_SIZE = 500
WRITERS = 2


@dataclass(frozen=True)
class DatabaseProfile:
    driver: str
    url_prefix: str
    column_types: str
    reset_statement: str

    def url(self, host: str, port: int, database: str) -> str:
        return f"{self.url_prefix}//{host}:{port}/{database}"


MYSQL = DatabaseProfile(
    driver="com.mysql.cj.jdbc.Driver",
    url_prefix="jdbc:mysql:",
    column_types="city_name VARCHAR(100), country VARCHAR(100)",
    # MySQL's TRUNCATE restarts AUTO_INCREMENT.
    reset_statement="TRUNCATE TABLE {table}",
)

POSTGRESQL = DatabaseProfile(
    driver="org.postgresql.Driver",
    url_prefix="jdbc:postgresql:",
    column_types="city_name VARCHAR(100), country VARCHAR(100)",
    reset_statement="TRUNCATE TABLE {table} RESTART IDENTITY",
)

# Which database and table profile serve each region.
REGION_DATABASES = {
    SOUTHEAST_ASIA_TABLE.name: (MYSQL, SOUTHEAST_ASIA_TABLE),
    EAST_ASIA_TABLE.name: (POSTGRESQL, EAST_ASIA_TABLE),
}


def connection_options(profile: DatabaseProfile, url: str, table: str, user: str, password: str) -> dict[str, str]:
    """Driver, URL, table and credentials of one target table."""
    return {"driver": profile.driver, "url": url, "dbtable": table, "user": user, "password": password}


def append_options(profile: DatabaseProfile, url: str, table: str, user: str, password: str) -> dict[str, str]:
    """Options of an append: batches of 500 rows, at most two connections."""
    return {
        **connection_options(profile, url, table, user, password),
        "batchsize": str(BATCH_SIZE),
        "numPartitions": str(WRITERS),
        "createTableColumnTypes": profile.column_types,
    }


def table_exists(spark: SparkSession, options: dict[str, str]) -> bool:
    """True when the table can be read (a query that returns no rows)."""
    probe = {**options, "query": f"SELECT * FROM {options['dbtable']} WHERE 1 = 0"}
    probe.pop("dbtable")
    try:
        spark.read.format("jdbc").options(**probe).load().schema
        return True
    except Exception:  # the database reports a missing table as a driver error
        return False


def rows_to_append(df: DataFrame, table: TableProfile) -> DataFrame:
    """Rows in the table's column types, in few enough partitions that each may hold a connection."""
    return conform_types(df, table).select(*STORED_COLUMNS).coalesce(WRITERS)


def append(df: DataFrame, table: TableProfile, profile: DatabaseProfile, url: str, name: str, user: str, password: str) -> None:
    """Append rows in the table's column types, skipping an empty batch and
    refusing to create a table that is missing (it would lack the id column)."""
    spark = df.sparkSession
    opts = append_options(profile, url, name, user, password)
    if not table_exists(spark, opts):
        raise RuntimeError(f"table {name} does not exist; create it with its id column first")
    if df.isEmpty():
        return
    rows_to_append(df, table).write.format("jdbc").options(**opts).mode("append").save()


def read_by_id(spark: SparkSession, profile: DatabaseProfile, url: str, name: str, user: str, password: str, row_id: int) -> DataFrame:
    """The row with a given id; the filter is pushed into the database query."""
    df = spark.read.format("jdbc").options(**connection_options(profile, url, name, user, password)).load()
    return df.filter(df["id"] == row_id).limit(1)


def reset_options(profile: DatabaseProfile, url: str, table: str, user: str, password: str) -> dict[str, str]:
    """Options of a read that first empties ``table`` and restarts its ids:
    the profile's reset statement runs when the session opens, then a
    one-row query completes the read."""
    opts = connection_options(profile, url, table, user, password)
    opts.pop("dbtable")
    return {**opts, "sessionInitStatement": profile.reset_statement.format(table=table), "query": "SELECT 1 AS done"}


def reload(df: DataFrame, table: TableProfile, profile: DatabaseProfile, url: str, name: str, user: str, password: str) -> None:
    """Full refresh of one table: empty it, restart its id counter at 1 (the
    table and its id column stay), then append ``df``."""
    spark = df.sparkSession
    spark.read.format("jdbc").options(**reset_options(profile, url, name, user, password)).load().collect()
    append(df, table, profile, url, name, user, password)


def batch_writer(region: str, url: str, name: str, user: str, password: str) -> Callable[[DataFrame, int], None]:
    """Appends a stream's micro-batches to the region's database table.  A
    micro-batch replayed after a failure is appended again."""
    profile, table = REGION_DATABASES[region]
    return lambda rows, batch_id: append(rows, table, profile, url, name, user, password)
