"""The flagship stream: restart, replay, empty batches, triggers, failures."""

from __future__ import annotations

import os
import secrets
import tempfile

import pytest
from pyspark.sql import functions as F
from monsoon.operators.feed import decode_records
from monsoon.plans import common
from monsoon.sources import targets
from monsoon.streaming import etl


def _scratch():
    return tempfile.mkdtemp(prefix="run-stream-")


def test_replayed_batch_replaces_its_output(spark, small):
    root = _scratch()
    routes = etl.routes_under(root)
    etl.create_targets(spark, routes)
    decoded = common.decoded(spark, small, keep_raw=True)
    route = routes[0]
    batch = decoded.filter(F.col("topic") == route.topic)
    first = etl.load_batch(batch, 0, route)
    etl.load_batch(batch, 0, route)
    stored = targets.read_table_rows(spark, route.table, route.profile.schema)
    assert stored.count() == first["stored"]
    quarantined = targets.read_table_rows(spark, route.quarantine, etl.QUARANTINE_SCHEMA)
    assert quarantined.count() == first["rejected"]
    assert first["stored"] + first["rejected"] == batch.count()
    assert sorted(r["id"] for r in stored.collect()) == list(range(1, first["stored"] + 1))


def test_empty_batch_leaves_target_untouched(spark, small):
    root = _scratch()
    routes = etl.routes_under(root)
    etl.create_targets(spark, routes)
    empty = common.decoded(spark, small, keep_raw=True).limit(0)
    assert etl.load_batch(empty, 0, routes[0]) == {"stored": 0, "rejected": 0}
    assert not os.path.exists(os.path.join(routes[0].table, "data"))


def test_only_rejected_rows_are_cached_with_their_text(spark, monkeypatch):
    # Documents made up for the test: a long valid one that comes twice, and three that are refused.
    valid = '{"name":"Osaka","sys":{"country":"JP"},"dt":1700000000,"main":{"temp":290.0},"note":"' + secrets.token_hex(200_000) + '"}'
    texts = [valid, valid, None, "", '{"name":']
    rows = [(None if t is None else bytearray(t.encode()), "east_asia", 0, max(i, 1), None) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp")
    route = etl.routes_under(_scratch())[1]
    etl.create_targets(spark, [route])
    cached = lambda: sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before, during, run = cached(), [], etl.in_parallel

    def observed(writes):
        during.append(cached() - before)
        return run(writes)

    monkeypatch.setattr(etl, "in_parallel", observed)
    assert etl.load_batch(decode_records(records, [], keep_raw=True), 0, route) == {"stored": 2, "rejected": 3}
    assert during[0] < len(valid)
    quarantined = etl.read_quarantine(spark, [route]).orderBy("offset").select("offset", "reason", "raw").collect()
    assert [tuple(r) for r in quarantined] == [(i, "null_city_name", texts[i]) for i in (2, 3, 4)]
    assert [r["city_name"] for r in etl.read_targets(spark, [route]).collect()] == ["Osaka", "Osaka"]


def test_tables_are_written_by_all_tasks(spark, small):
    root = _scratch()
    routes = etl.routes_under(root)
    etl.create_targets(spark, routes)
    decoded = common.decoded(spark, small, keep_raw=True).repartition(8)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # a batch this small would go to one task
    spark.conf.set(merging, "false")
    try:
        etl.load_batch(decoded.filter(F.col("topic") == routes[1].topic), 0, routes[1])
    finally:
        spark.conf.unset(merging)
    folder = os.path.join(routes[1].table, "data", "batch_id=0")
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) > 2
