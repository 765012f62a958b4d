"""Physical plans: pushdown, pruning, parse-once, and no pair-producing joins."""

from __future__ import annotations

import re

import pytest

from monsoon.plans import analytics, extract, feed, history


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan_and_documents_parse_once(spark, small):
    plan = plan_of(feed.decode_messages(spark, small))
    assert "PushedFilters: [In(topic, [east_asia,southeast_asia])]" in plan
    assert plan.count("from_json(") == 1


def test_validity_filter_does_not_reparse(spark, small):
    plan = plan_of(feed.dedup_observations(spark, small))
    assert plan.count("from_json(") == 1


def test_key_lookup_is_pushed_into_the_scan(spark, small):
    plan = plan_of(history.observation_lookup(spark, small, id=1))
    assert "EqualTo(id,1)" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(feed.duplicate_message_report(spark, small))
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    plan = plan_of(extract.catalog_scan(spark, small))
    assert "ReadSchema: struct<city_id:bigint,name:string,country:string>" in plan


def test_rolling_mean_keeps_running_totals(spark, small):
    """A frame with a moving start is read again for every row, which is
    quadratic in the observations a city delivers in a day."""
    plan = plan_of(analytics.rolling_24h_temperature(spark, small))
    starts = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)
    assert starts and set(starts) == {"unboundedpreceding$()"}


def test_small_scans_are_spread_but_split_tables_are_not(spark, small, tmp_path):
    import os

    from monsoon.plans import common

    one = common.records(spark, small)
    assert "RoundRobinPartitioning" in plan_of(one)
    folder = tmp_path / "tables"
    folder.mkdir()
    for f in os.listdir(small):
        if f != "weather_messages.parquet":
            os.symlink(os.path.join(small, f), folder / f)
    parallelism = spark.sparkContext.defaultParallelism
    spark.read.parquet(f"{small}/weather_messages.parquet").repartition(parallelism).write.parquet(str(folder / "weather_messages.parquet"))
    many = common.records(spark, str(folder))
    assert "RoundRobinPartitioning" not in plan_of(many)
