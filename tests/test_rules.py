"""Job rules on small hand-built tables with boundary cases."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from monsoon.functions.regions import DEFAULT_REGIONS
from monsoon.plans import analytics, feed

EPOCH = datetime(1970, 1, 1)


def doc(name, code, when, kelvin, humidity=50, wind=1.0):
    """A made-up weather document."""
    return json.dumps({
        "name": name, "sys": {"country": code}, "dt": int((when - EPOCH).total_seconds()),
        "main": {"temp": kelvin, "humidity": humidity}, "wind": {"speed": wind}, "id": 1, "timezone": 25200,
    })


def write_tables(spark, folder, records):
    """records: (topic, offset, publish datetime, document text)."""
    rows = [
        (None, d.encode(), topic, 0, off, pub.replace(tzinfo=timezone.utc), 0)
        for topic, off, pub, d in records
    ]
    spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    ).write.parquet(f"{folder}/weather_messages.parquet")
    spark.createDataFrame(list(DEFAULT_REGIONS), "country_code string, country_name string, topic string").write.parquet(
        f"{folder}/region_codes.parquet"
    )
    return str(folder)


T = datetime(2026, 3, 10, 10, 0, 0)
SEA = "southeast_asia"


def k(c):
    return round(c + 273.15, 2)


def test_dedup_keeps_first_published_copy(spark, tmp_path):
    d = write_tables(spark, tmp_path, [
        (SEA, 1, T + timedelta(minutes=9), doc("Huế", "VN", T, k(30.0))),
        (SEA, 2, T + timedelta(minutes=5), doc("Huế", "VN", T, k(31.0))),
        (SEA, 3, T + timedelta(minutes=7), doc("Huế", "VN", T, k(32.0))),
        (SEA, 4, T + timedelta(minutes=5), doc("huế", "VN", T, k(33.0))),
    ])
    rows = {r["city_name"]: r for r in feed.dedup_observations(spark, d).collect()}
    assert rows["Huế"]["temperature"] == 31.0 and rows["Huế"]["copies"] == 3
    assert rows["huế"]["copies"] == 1


def test_as_of_takes_latest_time_then_latest_copy(spark, tmp_path):
    d = write_tables(spark, tmp_path, [
        (SEA, 1, T, doc("Huế", "VN", T, k(20.0))),
        (SEA, 2, T + timedelta(hours=1), doc("Huế", "VN", T + timedelta(hours=1), k(21.0))),
        (SEA, 3, T + timedelta(hours=3), doc("Huế", "VN", T + timedelta(hours=1), k(22.0))),
        (SEA, 4, T + timedelta(hours=3), doc("Huế", "VN", T + timedelta(hours=2), k(23.0))),
    ])
    out = analytics.as_of_snapshot(spark, d, as_of=str(T + timedelta(hours=1, minutes=30))).collect()
    assert [(r["time"], r["temperature"]) for r in out] == [(T + timedelta(hours=1), 22.0)]


def test_hottest_keeps_ties_at_the_cut(spark, tmp_path):
    temps = [40.0, 39.0, 38.0, 37.0, 36.0, 36.0, 35.0]
    d = write_tables(spark, tmp_path, [
        (SEA, i, T, doc(f"city{i}", "VN", T, k(t))) for i, t in enumerate(temps)
    ])
    out = sorted((r["rank"], r["city_name"]) for r in analytics.hottest_cities_daily(spark, d).collect())
    assert [r for r, _ in out] == [1, 2, 3, 4, 5, 5]


def test_windiest_keeps_ties_at_the_cut(spark, tmp_path):
    winds = [20.0] * 3 + [15.0] * 8 + [10.0]
    d = write_tables(spark, tmp_path, [
        (SEA, i, T, doc(f"city{i}", "VN", T, k(25.0), wind=w)) for i, w in enumerate(winds)
    ])
    out = analytics.windiest_cities(spark, d).collect()
    assert sorted(r["rank"] for r in out) == [1, 1, 1] + [4] * 8


def test_heat_streaks_break_on_missing_days(spark, tmp_path):
    days = [0, 1, 2, 4, 5, 6, 7]
    temps = [35.0, 36.0, 35.5, 37.0, 38.0, 34.9, 40.0]
    d = write_tables(spark, tmp_path, [
        (SEA, i, T, doc("Huế", "VN", T + timedelta(days=day), k(t))) for i, (day, t) in enumerate(zip(days, temps))
    ])
    out = [(r["start_date"], r["end_date"], r["days"], r["peak_temperature"]) for r in analytics.heat_streaks(spark, d).collect()]
    assert out == [(T.date(), (T + timedelta(days=2)).date(), 3, 36.0)]


def test_hourly_grid_interpolates_between_observations(spark, tmp_path):
    d = write_tables(spark, tmp_path, [
        (SEA, 1, T, doc("Huế", "VN", T, k(10.0))),
        (SEA, 2, T, doc("Huế", "VN", T + timedelta(hours=2, minutes=30), k(15.0))),
        (SEA, 3, T, doc("Vinh", "VN", T + timedelta(minutes=10), k(15.0))),
        (SEA, 4, T, doc("Vinh", "VN", T + timedelta(minutes=50), k(16.0))),
    ])
    out = sorted((r["city_name"], r["hour"], round(r["temperature"], 9), r["interpolated"]) for r in analytics.hourly_temperature_grid(spark, d).collect())
    assert out == [
        ("Huế", T, 10.0, False),
        ("Huế", T + timedelta(hours=1), 12.0, True),
        ("Huế", T + timedelta(hours=2), 14.0, True),
    ]


def test_sessions_split_only_after_longer_gaps(spark, tmp_path):
    times = [T, T + timedelta(hours=3), T + timedelta(hours=6, seconds=1), T + timedelta(hours=7)]
    d = write_tables(spark, tmp_path, [(SEA, i, T, doc("Huế", "VN", t, k(20.0))) for i, t in enumerate(times)])
    out = sorted((r["session_start"], r["session_end"], r["observations"]) for r in analytics.reporting_sessions(spark, d).collect())
    assert out == [(times[0], times[1], 2), (times[2], times[3], 2)]


def test_rolling_window_excludes_its_start(spark, tmp_path):
    times = [T, T + timedelta(hours=24), T + timedelta(hours=24, seconds=1)]
    temps = [10.0, 20.0, 30.0]
    d = write_tables(spark, tmp_path, [(SEA, i, T, doc("Huế", "VN", t, k(v))) for i, (t, v) in enumerate(zip(times, temps))])
    out = sorted((r["time"], r["window_observations"], r["rolling_avg_temperature"]) for r in analytics.rolling_24h_temperature(spark, d).collect())
    assert out == [(times[0], 1, 10.0), (times[1], 1, 20.0), (times[2], 2, 25.0)]


def test_out_of_order_and_late_arrivals(spark, tmp_path):
    d = write_tables(spark, tmp_path, [
        (SEA, 1, T + timedelta(hours=2), doc("Huế", "VN", T + timedelta(hours=2), k(20.0))),
        (SEA, 2, T + timedelta(hours=3), doc("Huế", "VN", T + timedelta(hours=1), k(20.0))),
        (SEA, 3, T + timedelta(hours=4), doc("Huế", "VN", T + timedelta(hours=3), k(20.0))),
        (SEA, 4, T + timedelta(hours=5), doc("Huế", "VN", T + timedelta(hours=4), k(20.0))),
    ])
    late = sorted((r["offset"], r["lag_seconds"]) for r in feed.late_arrivals(spark, d).collect())
    assert late == [(2, 7200)]
    ooo = [(r["offset"], r["prior_max_time"]) for r in analytics.out_of_order_observations(spark, d).collect()]
    assert ooo == [(2, T + timedelta(hours=2))]


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata"])
def test_local_time_uses_document_offset(spark, tmp_path, tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        d = write_tables(spark, tmp_path, [(SEA, 1, T, doc("Huế", "VN", datetime(2026, 3, 10, 20, 0), k(20.0)))])
        r = feed.local_time_observations(spark, d).first()
        assert r["local_time"] == datetime(2026, 3, 11, 3, 0) and str(r["local_date"]) == "2026-03-11"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reload_strict_mode_raises_for_missing_first_row(spark, tmp_path):
    from monsoon.plans import history
    from monsoon.sources.targets import RowMissing

    # Made-up readings: only east_asia has a valid one.
    rows = [(1, "East_Asia ", "Kyoto", "Japan", "2026-03-01 05:00:00", 10.0, 50.0, 1.0, None),
            (2, "southeast_asia", None, "Vietnam", "2026-03-01 05:00:00", 30.0, 60.0, 2.0, None)]
    spark.createDataFrame(rows, "reading_id bigint, target string, city_name string, country string, time_text string, "
                                "temperature double, humidity double, wind_speed double, note string").write.parquet(
        str(tmp_path / "manual_readings.parquet"))
    report = {r["target"]: r for r in history.reload_and_validate(spark, str(tmp_path)).collect()}
    assert (report["east_asia"]["loaded"], report["east_asia"]["first_row_present"]) == (1, True)
    assert (report["southeast_asia"]["loaded"], report["southeast_asia"]["rejected"]) == (0, 1)
    assert report["southeast_asia"]["table_exists"] and not report["southeast_asia"]["first_row_present"]
    with pytest.raises(RowMissing):
        history.reload_and_validate(spark, str(tmp_path), strict=True)


def test_validate_load_strict(spark, tmp_path):
    from monsoon.plans import history
    from monsoon.sources.targets import RowMissing

    rows = [(2, "east_asia", "Kyoto", "Japan", datetime(2026, 2, 1), 1.0, 2.0, 3.0, datetime(2026, 2, 1, tzinfo=timezone.utc), 1)]
    spark.createDataFrame(rows, "id bigint, region string, city_name string, country string, time timestamp_ntz, temperature double, "
                                "humidity double, wind_speed double, loaded_at timestamp, batch_id bigint").write.parquet(
        str(tmp_path / "weather_history.parquet"))
    report = {(r["target"], r["check"]): r["passed"] for r in history.validate_load(spark, str(tmp_path), expected_ids=(1, 2)).collect()}
    assert report == {("southeast_asia", "table_exists"): True, ("east_asia", "table_exists"): True,
                      ("southeast_asia", "id_1_present"): False, ("east_asia", "id_1_present"): False,
                      ("southeast_asia", "id_2_present"): False, ("east_asia", "id_2_present"): True}
    with pytest.raises(RowMissing):
        history.validate_load(spark, str(tmp_path), strict=True)


def test_export_rerun_replaces_only_its_partitions(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from monsoon.plans import history

    h = spark.read.parquet(f"{small}/weather_history.parquet")
    out = str(tmp_path / "export")
    history.export_by_date(h, out)
    first_day = h.select(F.min(F.col("time").cast("date"))).first()[0]
    again = h.filter(F.col("time").cast("date") == F.lit(first_day)).orderBy("id").limit(1)
    region = again.first()["region"]
    history.export_by_date(again, out)
    back = history.read_export(spark, out)
    same = (F.col("date") == F.lit(first_day)) & (F.col("region") == F.lit(region))
    h_same = (F.col("time").cast("date") == F.lit(first_day)) & (F.col("region") == F.lit(region))
    assert back.filter(same).count() == 1
    assert back.filter(~same).count() == h.filter(~h_same).count()
    assert {d.name.split("=")[0] for d in (tmp_path / "export").iterdir() if d.is_dir()} == {"region"}


@pytest.mark.parametrize("tz", ["Asia/Kolkata", "America/Los_Angeles"])
def test_trend_and_staleness_ignore_session_time_zone(spark, small, tz):
    from monsoon.plans import history

    base = sorted(tuple(r) for r in analytics.city_temperature_trend(spark, small, min_rows=5).collect())
    stale = sorted(tuple(r) for r in history.stale_cities(spark, small).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        assert sorted(tuple(r) for r in analytics.city_temperature_trend(spark, small, min_rows=5).collect()) == base
        assert sorted(tuple(r) for r in history.stale_cities(spark, small).collect()) == stale
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_validate_load_reports_a_missing_table(spark, tmp_path):
    from monsoon.plans import history
    from monsoon.sources.targets import TableMissing

    assert {r["passed"] for r in history.validate_load(spark, str(tmp_path)).collect()} == {False}
    with pytest.raises(TableMissing):
        history.validate_load(spark, str(tmp_path), strict=True)
