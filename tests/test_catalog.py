"""Catalogue clustering against a brute-force union-find."""

from __future__ import annotations

import unicodedata

import pytest

from monsoon.plans.catalog import catalog_place_clusters


def _norm(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


def brute_force_clusters(rows):
    ents = [
        (r["city_id"], r["country"].strip().upper(), _norm(r["name"]), r["coord"]["lat"], r["coord"]["lon"])
        for r in rows
        if r["name"] is not None and r["country"] is not None and r["coord"] is not None
        and r["coord"]["lat"] is not None and r["coord"]["lon"] is not None
    ]
    parent = {e[0]: e[0] for e in ents}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(ents):
        for b in ents[i + 1:]:
            if a[1] == b[1] and a[2] == b[2] and abs(a[3] - b[3]) <= 0.1 and abs(a[4] - b[4]) <= 0.1:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for e in ents:
        members.setdefault(find(e[0]), []).append(e[0])
    out = {}
    for ids in members.values():
        for i in ids:
            out[i] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_place_clusters_match_union_find(spark, request, tables):
    d = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{d}/city_catalog.parquet").collect()
    want = brute_force_clusters(rows)
    got = {r["city_id"]: (r["cluster_id"], r["cluster_size"]) for r in catalog_place_clusters(spark, d).collect()}
    assert got == want


def test_chains_close_transitively(spark, tmp_path):
    # Made-up catalogue: A-B and B-C are within 0.1 degrees, A-C are not.
    rows = [
        (1, "Tân An", "VN", (106.40, 10.50)),
        (2, "tân  an ", "vn", (106.49, 10.55)),
        (3, "Tan An", "VN", (106.40, 10.52)),
        (4, "Tân An", "VN", (106.58, 10.60)),
        (5, "Tân An", "VN", (107.00, 10.50)),
    ]
    df = spark.createDataFrame(rows, "city_id bigint, name string, country string, coord struct<lon:double,lat:double>")
    df.write.parquet(str(tmp_path / "city_catalog.parquet"))
    spark.createDataFrame([("VN", "Vietnam", "southeast_asia")], "country_code string, country_name string, topic string").write.parquet(
        str(tmp_path / "region_codes.parquet")
    )
    got = {r["city_id"]: (r["cluster_id"], r["cluster_size"]) for r in catalog_place_clusters(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 4: (1, 3), 3: (3, 1), 5: (5, 1)}


@pytest.mark.parametrize("seed,steps,n", [(1, 120, 400), (2, 120, 400), (3, 400, 150), (4, 600, 250)])
def test_lattice_matches_union_find(spark, tmp_path, seed, steps, n):
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Made-up entries on a 0.005-degree lattice: many pairs lie exactly
        # 0.1 apart, and cells on every side and corner are occupied.
        lat = round(10 + rnd.randrange(0, steps) * 0.005, 3)
        lon = round(106 + rnd.randrange(0, steps) * 0.005, 3)
        rows.append((i + 1, rnd.choice(["Tân An", "Bến Cát"]), rnd.choice(["VN", "vn "]), (lon, lat)))
    df = spark.createDataFrame(rows, "city_id bigint, name string, country string, coord struct<lon:double,lat:double>")
    df.write.parquet(str(tmp_path / "city_catalog.parquet"))
    spark.createDataFrame([("VN", "Vietnam", "southeast_asia")], "country_code string, country_name string, topic string").write.parquet(
        str(tmp_path / "region_codes.parquet")
    )
    want = brute_force_clusters([{"city_id": r[0], "name": r[1], "country": r[2], "coord": {"lon": r[3][0], "lat": r[3][1]}} for r in rows])
    got = {r["city_id"]: (r["cluster_id"], r["cluster_size"]) for r in catalog_place_clusters(spark, str(tmp_path)).collect()}
    assert got == want
    if steps > 120:
        assert len({c for c, _ in want.values()}) > 5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_link_distance_is_exact_around_the_equator(spark, tmp_path, seed):
    import random

    rnd = random.Random(seed)
    # Made-up entries: a known diagonal pair at the limit, and points whose
    # four-decimal coordinates often differ by 0.1 in latitude.
    points = [(114.9041, 0.038), (114.9991, 0.138)]
    for _ in range(120):
        lat, lon = rnd.randrange(-3000, 3000) / 10000, 100 + rnd.randrange(12000) / 10000
        points += [(lon, lat), (round(lon + rnd.choice([-1, 1]) * rnd.choice([0.1, 0.0955, 0.1001]), 4), round(lat + 0.1, 4))]
    rows = [(i + 1, "Pontianak", "ID", point) for i, point in enumerate(points)]
    spark.createDataFrame(rows, "city_id bigint, name string, country string, coord struct<lon:double,lat:double>").write.parquet(str(tmp_path / "city_catalog.parquet"))
    want = brute_force_clusters([{"city_id": r[0], "name": r[1], "country": r[2], "coord": {"lon": r[3][0], "lat": r[3][1]}} for r in rows])
    got = {r["city_id"]: (r["cluster_id"], r["cluster_size"]) for r in catalog_place_clusters(spark, str(tmp_path)).collect()}
    assert got == want and got[2][0] == 1
