"""The long-running load: regional topics into their target tables until stopped.

    spark-submit --packages <Kafka connector> monsoon/streaming/__main__.py \\
        broker:9092 /data/weather /data/targets --databases databases.json

Reads the region table from the tables folder and keeps tables, quarantines
and checkpoints under the root folder.  Rows of a region named in the JSON
file ``{"east_asia": {"url": ..., "name": ..., "user": ..., "password": ...}}``
go to that database table instead.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from monsoon.functions.regions import SUBSCRIBED_TOPICS
from monsoon.plans.common import region_rows
from monsoon.plans.loads import run_weather_etl
from monsoon.sources.jdbc import batch_writer
from monsoon.sources.topics import kafka_source_options, read_kafka_stream


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run until a query stops or fails."""
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("servers", help="Kafka bootstrap servers")
    parser.add_argument("tables_dir")
    parser.add_argument("root")
    parser.add_argument("--databases", help="JSON file with a database table for each region")
    parser.add_argument("--max-offsets", type=int, help="most records of a micro-batch")
    args = parser.parse_args(argv)
    databases = {}
    if args.databases:
        with open(args.databases) as file:
            databases = json.load(file)
    spark = SparkSession.builder.appName("monsoon load").getOrCreate()
    options = kafka_source_options(args.servers, SUBSCRIBED_TOPICS, max_offsets_per_trigger=args.max_offsets)
    writers = {region: batch_writer(region, **database) for region, database in databases.items()}
    run_weather_etl(spark, read_kafka_stream(spark, options), region_rows(spark, args.tables_dir), args.root, available_now=False, writers=writers)


if __name__ == "__main__":
    main()
