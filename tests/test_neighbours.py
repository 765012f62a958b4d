"""Nearest places and nearest times against plain comparisons of all pairs."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.operators.ids import ordered_ids
from monsoon.operators.neighbours import nearest_places
from monsoon.plans.stations import adjusted_means, city_versions, grid_temperatures


def _places() -> list[tuple[int, float, float]]:
    rng = random.Random(2)
    town = [(rng.gauss(21, 0.01), rng.gauss(105.8, 0.01)) for _ in range(150)]
    wide = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(150)]
    edges = [(90.0, 0.0), (89.9, 170.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -179.99), (0.0, 179.98), (21.0, 105.8)]
    same = [(35.5, 139.5)] * 40
    places = town + wide + edges + same
    ids = rng.sample(range(10_000), len(places))
    return [(i, *p) for i, p in zip(ids, places)]


def _half_chord(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[1], a[2], b[1], b[2]))
    return math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2


@pytest.mark.parametrize("n", [400, 4, 1, 0])
def test_nearest_places_equal_all_pairs(spark, n):
    places = _places()[:n]
    got = nearest_places(spark.createDataFrame(places, "id bigint, lat double, lon double"), 5).collect()
    found = {}
    for row in got:
        found.setdefault(row["id"], set()).add(row["neighbour_id"])
    by_id = {p[0]: p for p in places}
    assert len(got) == sum(map(len, found.values()))
    for place in places:
        others = sorted((_half_chord(place, o), o[0]) for o in places if o[0] != place[0])[:5]
        mine = found.get(place[0], set())
        # Distances decide; the two formulas may round equal ones differently except at the same spot.
        assert sorted(_half_chord(place, by_id[i]) for i in mine) == pytest.approx([d for d, _ in others], rel=1e-6, abs=1e-15)
        if others and others[-1][0] == 0:
            assert mine == {i for _, i in others}


def test_ids_follow_an_order_with_many_ties(spark):
    rows = [(None if i % 3 else i % 5, i * 7 % 1000) for i in range(1000)]
    got = ordered_ids(spark.createDataFrame(rows, "a int, b int").repartition(5), ["a", "b"], start=F.lit(10)).collect()
    ranked = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["id"])] == ranked
    assert sorted(r["id"] for r in got) == list(range(11, 1011))


def test_a_city_gets_a_version_for_every_change(spark):
    # Made-up reports: renamed on the third day, back again on the fifth.
    names = ["Hue", "Hue", "Huế", "Huế", "Hue", None, None]
    rows = [(1, datetime(2026, 3, d + 1), name, "Vietnam", 25200) for d, name in enumerate(names)] + [(2, datetime(2026, 3, 1), "Osaka", "Japan", None)]
    got = city_versions(spark.createDataFrame(rows, "city_id bigint, time timestamp_ntz, city_name string, country string, utc_offset int")).collect()
    days = [(r["city_id"], r["valid_from"].date(), r["valid_to"] and r["valid_to"].date(), r["city_name"]) for r in got]
    d = lambda n: date(2026, 3, n)
    assert sorted(days, key=lambda r: r[:2]) == [
        (1, d(1), d(3), "Hue"), (1, d(3), d(5), "Huế"), (1, d(5), d(6), "Hue"), (1, d(6), None, None), (2, d(1), None, "Osaka")
    ]


def test_grid_points_near_poles_and_the_date_line(spark):
    cities = [(90.0, 0.0, 1.0), (89.5, 100.0, 3.0), (0.0, 179.9, 10.0), (0.1, -179.9, 20.0), (-89.99, -180.0, 5.0), (91.0, 0.0, 99.0)]
    rows = [(date(2026, 3, 1), t, lat, lon) for lat, lon, t in cities]
    got = {(r["lat"], r["lon"]): (r["cities"], r["temperature"]) for r in grid_temperatures(spark.createDataFrame(rows, "date date, temperature double, lat double, lon double"), 5.0, 600.0).collect()}
    expected = {}
    for lat in range(-90, 91, 5):
        for lon in range(-180, 180, 5):
            near = []
            for row in rows[:-1]:
                km = 2 * 6371 * math.asin(min(1.0, math.sqrt(_half_chord((0, lat, lon), (0, *row[2:])))))
                if km <= 600:
                    near.append((1 / (1 + km * km), row[1]))
            if near:
                expected[lat, lon] = (len(near), sum(w * t for w, t in near) / sum(w for w, _ in near))
    assert set(got) == set(expected)
    for point, (n, t) in expected.items():
        assert got[point][0] == n and got[point][1] == pytest.approx(t, rel=1e-9)


def test_adjusted_means_equal_least_squares_over_cities_and_dates(spark):
    rng = random.Random(11)
    rows = []
    for city in range(40):
        # Made-up countries; in the second one two groups of cities share no date.
        days = range(12) if city < 20 else range(6) if city % 2 else range(6, 12)
        for day in rng.sample(days, rng.randrange(1, 6)):
            rows.append((city, "A" if city < 20 else "B", date(2026, 3, day + 1), 20 + city + 3 * math.sin(day) + rng.gauss(0, 1)))
    got = {r["city_id"]: r for r in adjusted_means(spark.createDataFrame(rows, "city_id bigint, country string, date date, temperature double")).collect()}
    for country in "AB":
        own = [r for r in rows if r[1] == country]
        cities, dates = sorted({r[0] for r in own}), sorted({r[2] for r in own})
        matrix = np.zeros((len(own), len(cities) + len(dates)))
        for n, r in enumerate(own):
            matrix[n, cities.index(r[0])] = matrix[n, len(cities) + dates.index(r[2])] = 1
        value = np.linalg.lstsq(matrix, np.array([r[3] for r in own]), rcond=None)[0]
        for n, city in enumerate(cities):
            group, before = {city}, set()
            while group != before:
                before = set(group)
                shared = {r[2] for r in own if r[0] in group}
                group = {r[0] for r in own if r[2] in shared}
            expected = value[n] + np.mean([value[len(cities) + dates.index(d)] for d in shared])
            assert got[city]["adjusted_temperature"] == pytest.approx(expected, abs=1e-6)
            assert got[city]["days"] == sum(r[0] == city for r in own)
