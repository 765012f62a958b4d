"""Clean catalogues, lost records and facts with their city version (made-up rows)."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from monsoon.plans import catalog
from monsoon.plans.warehouse import build_warehouse
from monsoon.session import new_work_dir
from monsoon.sources.catalog import read_catalog_json
from monsoon.sources.targets import read_snapshot

REGIONS = [("VN", "Vietnam", "southeast_asia"), ("JP", "Japan", "east_asia")]


def _tables(spark, **tables) -> str:
    folder = new_work_dir(spark, "tables")
    spark.createDataFrame(REGIONS, "country_code string, country_name string, topic string").write.parquet(f"{folder}/region_codes.parquet")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


CATALOG = "city_id bigint, name string, state string, country string, coord struct<lon: double, lat: double>"


def test_a_clean_catalogue_keeps_one_entry_per_place(spark):
    rows = [
        (5, "  Hoi   An", None, "vn ", (108.3, 15.9)), (3, "HOI AN", None, "VN", (108.35, 15.88)), (9, "Hoi An", None, "VN", (105.0, 21.0)),
        (11, "Hoi An", None, "VN", None), (12, None, None, "VN", (1.0, 1.0)), (13, " ", None, "VN", (1.0, 1.0)), (14, "Paris", None, "FR", (2.3, 48.9)),
        (15, "Nagano", None, "JP", (None, 36.6)),
    ]
    path = new_work_dir(spark, "catalog")
    got = catalog.catalog_rebuild(spark, _tables(spark, city_catalog=(rows, CATALOG)), path)
    assert sorted((r["city_id"], r["name"], r["country"], r["merged_ids"]) for r in got.collect()) == [
        (3, "HOI AN", "VN", [3, 5]), (9, "Hoi An", "VN", [9]), (11, "Hoi An", "VN", [11]), (15, "Nagano", "JP", [15])
    ]
    # The written file reads back as the catalogue, and cleaning it again changes nothing.
    back = read_catalog_json(spark, path)
    assert back.count() == 4
    again = catalog.catalog_rebuild(spark, _tables(spark, city_catalog=([tuple(r) for r in back.select(*[c.split()[0] for c in CATALOG.split(", ")[:4]], "coord").collect()], CATALOG)))
    same = ("city_id", "name", "country", "lat", "lon")
    assert sorted(map(tuple, again.select(*same).collect())) == sorted(map(tuple, got.select(*same).collect()))
    assert again.filter(F.size("merged_ids") != 1).count() == 0


def test_facts_name_the_city_version_of_their_time(spark):
    day = lambda d, h=0: datetime(2026, 3, d, h)
    epoch = lambda t: int(t.replace(tzinfo=timezone.utc).timestamp())
    document = lambda t, name: f'{{"name":"{name}","sys":{{"country":"VN"}},"dt":{epoch(t)},"id":1,"timezone":25200,"main":{{"temp":300.15}}}}'.encode()
    messages = [(None, document(day(5, 20), "Hue"), "southeast_asia", 0, 0, day(5, 21), 0), (None, document(day(8), "Huế"), "southeast_asia", 0, 1, day(8), 0)]
    history = [
        (1, "southeast_asia", "Hue", "Vietnam", day(1), 20.0), (2, "southeast_asia", "HUE ", "Vietnam", day(6), 21.0),
        (3, "southeast_asia", "Hue", "Vietnam", day(8), 22.0), (4, "southeast_asia", "Atlantis", "Vietnam", day(8), 23.0),
    ]
    history = [(*h[:6], None, None, day(9), 0) for h in history]
    folder = _tables(
        spark, city_catalog=([(1, "Hue", None, "VN", None)], CATALOG),
        weather_messages=(messages, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"),
        weather_history=(history, "id bigint, region string, city_name string, country string, time timestamp_ntz, temperature double, humidity double, wind_speed double, loaded_at timestamp, batch_id bigint"),
    )
    root = new_work_dir(spark, "warehouse")
    facts = build_warehouse(spark, folder, root).select("time", "version_from", "local_date", "temperature", "source").collect()
    assert sorted(map(tuple, facts)) == [
        (day(1), day(5, 20), date(2026, 3, 1), 20.0, "history"), (day(5, 20), day(5, 20), date(2026, 3, 6), 27.0, "message"),
        (day(6), day(5, 20), date(2026, 3, 6), 21.0, "history"), (day(8), day(8), date(2026, 3, 8), 27.0, "message"),
    ]
    assert [r["city_name"] for r in read_snapshot(spark, f"{root}/unlinked").collect()] == ["Atlantis"]
    assert read_snapshot(spark, f"{root}/cities").count() == 2
