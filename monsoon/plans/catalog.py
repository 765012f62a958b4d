"""Catalogue quality jobs: defects, duplicate names and place clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.documents import MAX_TEXT_CHARS
from monsoon.functions.text import is_padded, nfc, normalised_code, normalised_name, tidy_name
from monsoon.operators.components import connected_components
from monsoon.plans import common
from monsoon.session import new_work_dir, use_checkpoint_root
from monsoon.sources.catalog import write_catalog_json
from monsoon.sources.tables import read_table

CATALOG_ISSUES = (
    "null_name",
    "null_country",
    "empty_country",
    "unknown_country",
    "wrong_case_country",
    "name_too_long",
    "padded_name",
    "non_nfc_name",
    "null_coord",
)

# Two entries are the same place when their coordinates differ by at most this
# many degrees in latitude and in longitude.
LINK_DEGREES = 0.1
# Grid cell edge.  Two cells apart is still under the link distance
# (2 x 0.045 = 0.09), with a margin far above rounding error, so entries in
# the same or adjacent cells are always linked without comparing them.
CELL_DEGREES = 0.045
# Linked entries lie at most this many cells apart (0.1 / 0.045 rounded up,
# plus one for rounding at cell edges).
CELL_REACH = 3
# Coordinates this close to the link distance are compared by their difference
# alone; moving one by the distance first could round to the other side.
ROUNDING_DEGREES = 1e-9


def catalog_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(code, normalised name) pairs shared by two or more entries, with their ids."""
    c = read_table(spark, tables_dir, "city_catalog", "city_id", "name", "country").filter(
        F.col("name").isNotNull() & F.col("country").isNotNull()
    )
    keyed = c.select("city_id", normalised_code(F.col("country")).alias("code"), normalised_name(F.col("name")).alias("norm_name"))
    groups = keyed.groupBy("code", "norm_name").agg(
        F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_list("city_id")).alias("city_ids")
    )
    return groups.filter(F.col("entries") >= 2)


def catalog_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per defect, all nine defects listed."""
    codes = [code for code, _, _ in common.region_rows(spark, tables_dir)]
    c = read_table(spark, tables_dir, "city_catalog", "name", "country", "coord")
    country = F.col("country")
    name = F.col("name")
    flags = {
        "null_name": name.isNull(),
        "null_country": country.isNull(),
        "empty_country": country == F.lit(""),
        "unknown_country": country.isNotNull() & (country != F.lit("")) & ~country.isin(*codes),
        "wrong_case_country": ~country.isin(*codes) & F.upper(country).isin(*codes),
        "name_too_long": F.char_length(name) > MAX_TEXT_CHARS,
        "padded_name": is_padded(name),
        "non_nfc_name": name != nfc(name),
        "null_coord": F.col("coord").isNull(),
    }
    counts = c.agg(*[F.count_if(F.coalesce(flags[i], F.lit(False))).alias(i) for i in CATALOG_ISSUES])
    stack = "stack({}, {}) as (issue, entries)".format(
        len(CATALOG_ISSUES), ", ".join(f"'{i}', `{i}`" for i in CATALOG_ISSUES)
    )
    return counts.selectExpr(stack).select("issue", F.col("entries").cast("bigint"))


def _place_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = read_table(spark, tables_dir, "city_catalog", "city_id", "name", "country", "coord").filter(
        F.col("name").isNotNull() & F.col("country").isNotNull() & F.col("coord").isNotNull()
    )
    e = c.select(
        "city_id",
        normalised_code(F.col("country")).alias("code"),
        normalised_name(F.col("name")).alias("norm_name"),
        F.col("coord.lat").alias("lat"),
        F.col("coord.lon").alias("lon"),
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return e.withColumn("cy", F.floor(F.col("lat") / CELL_DEGREES)).withColumn("cx", F.floor(F.col("lon") / CELL_DEGREES))


def _offsets(corner: bool) -> list[tuple[int, int]]:
    """Neighbour offsets in one half-plane (each unordered cell pair once)."""
    out = []
    for dy in range(0, CELL_REACH + 1):
        for dx in range(-CELL_REACH, CELL_REACH + 1):
            if dy == 0 and dx <= 0:
                continue
            if (abs(dy) >= 2 and abs(dx) >= 2) == corner:
                out.append((dy, dx))
    return out


def _offset_array(offsets: list[tuple[int, int]]):
    return F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in offsets])


def catalog_place_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries chained together by equal code and normalised name and
    coordinates within 0.1 degrees, closed transitively.

    No pairs of entries are ever formed.  Entries go on a grid of
    0.045-degree cells, grouped by code and name:

    * entries of one cell, and of two adjacent cells, are always linked, so
      each entry is tied to its cell's smallest id and adjacent cells are
      tied to each other;
    * cells two or three apart along one axis (at most one apart along the
      other) are linked exactly when their facing extreme coordinates are
      within the link distance;
    * diagonal cells two or three apart along both axes are decided by a
      sweep: points of both cells sorted by latitude, each point of the far
      cell checked against the best (furthest-reaching) point of the near
      cell seen so far; latitudes that differ by the link distance, give or
      take a rounding error, meet in a join instead.

    The cell links then go through :func:`connected_components`.
    """
    use_checkpoint_root(spark)
    # Normalised once: the entries feed four branches below, and the name
    # normalisation runs in Python.
    e = _place_entries(spark, tables_dir).checkpoint()
    group = ["code", "norm_name"]
    cell = [*group, "cy", "cx"]
    cells = e.groupBy(*cell).agg(
        F.min("city_id").alias("rep"),
        F.min("lat").alias("lat_lo"), F.max("lat").alias("lat_hi"),
        F.min("lon").alias("lon_lo"), F.max("lon").alias("lon_hi"),
    )
    cells = cells.checkpoint()
    star = e.join(cells.select(*cell, "rep"), cell).select(F.col("city_id").alias("src"), F.col("rep").alias("dst"))

    # Cell pairs decided from the cells alone.
    near = cells.select(*group, "rep", "lat_lo", "lat_hi", "lon_lo", "lon_hi", "cy", "cx",
                        F.explode(_offset_array(_offsets(corner=False))).alias("o"))
    other = cells.select(*group, F.col("cy").alias("ny"), F.col("cx").alias("nx"), F.col("rep").alias("nrep"),
                         F.col("lat_lo").alias("nlat_lo"), F.col("lon_lo").alias("nlon_lo"), F.col("lon_hi").alias("nlon_hi"))
    pairs = near.join(
        other,
        (near.code == other.code) & (near.norm_name == other.norm_name)
        & (other.ny == near.cy + near.o.dy) & (other.nx == near.cx + near.o.dx),
    )
    dy, dx = F.abs(F.col("o.dy")), F.abs(F.col("o.dx"))
    r = F.lit(LINK_DEGREES)
    linked = (
        F.when((dy <= 1) & (dx <= 1), F.lit(True))
        .when(dx <= 1, (F.col("nlat_lo") - F.col("lat_hi")) <= r)
        .when(F.col("o.dx") > 0, (F.col("nlon_lo") - F.col("lon_hi")) <= r)
        .otherwise((F.col("lon_lo") - F.col("nlon_hi")) <= r)
    )
    cell_links = pairs.filter(linked).select(F.col("rep").alias("src"), F.col("nrep").alias("dst"))

    # Diagonal cell pairs: a sweep over the points of both cells.  Coordinates
    # are mirrored so the far cell always lies up and to the right.
    points = e.select(*cell, "lat", "lon").distinct().join(cells.select(*cell, "rep"), cell)
    corners = _offset_array(_offsets(corner=True))
    sx = F.signum(F.col("o.dx"))
    a_side = points.select(*group, "cy", "cx", F.explode(corners).alias("o"), "lat", "lon", "rep").select(
        *group, "cy", "cx", "o", F.lit(0).alias("role"), F.col("lat").alias("y"), (sx * F.col("lon")).alias("x"),
        "lat", "lon", "rep",
    )
    b_side = points.select(*group, "cy", "cx", F.explode(corners).alias("o"), "lat", "lon", "rep").select(
        *group, (F.col("cy") - F.col("o.dy")).alias("cy"), (F.col("cx") - F.col("o.dx")).alias("cx"), "o",
        F.lit(1).alias("role"), (F.col("lat") - r + ROUNDING_DEGREES).alias("y"), (sx * F.col("lon")).alias("x"),
        "lat", "lon", "rep",
    )
    sweep = Window.partitionBy(*group, "cy", "cx", "o").orderBy(F.col("y").desc(), F.col("role")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reach = F.struct("x", "lat", "lon", "rep")
    best = F.max(F.when(F.col("role") == 0, reach)).over(sweep)
    swept = a_side.unionByName(b_side).withColumn("_best", best).filter(F.col("role") == 1).select("lat", "lon", "rep", "_best")
    band = lambda lat: F.floor(lat / (4 * ROUNDING_DEGREES))
    far = [*group, "cy", "cx", "o"]
    edge_a = a_side.groupBy(*far, "lat").agg(F.max(reach).alias("_best")).select(*far, band(F.col("lat")).alias("band"), "_best")
    limit = F.col("lat") - r
    edge_b = b_side.withColumn("band", F.explode(F.array_distinct(F.array(band(limit - ROUNDING_DEGREES), band(limit + ROUNDING_DEGREES)))))
    at_limit = edge_b.join(edge_a, [*far, "band"]).select("lat", "lon", "rep", "_best")
    corner_links = swept.unionByName(at_limit).filter(
        (F.abs(F.col("lat") - F.col("_best.lat")) <= r) & (F.abs(F.col("lon") - F.col("_best.lon")) <= r)
    ).select(F.col("_best.rep").alias("src"), F.col("rep").alias("dst"))

    edges = star.unionByName(cell_links).unionByName(corner_links)
    comps = connected_components(e.select(F.col("city_id").alias("id")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("city_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def catalog_rebuild(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """A clean catalogue with one entry per place, also written to ``path`` (by
    default in a fresh folder) in the JSON form that the extract job reads.

    Entries of one place cluster become one: the one with the smallest id,
    under a tidy name and country code.  Entries of other countries or without
    a name are left out."""
    codes = [code for code, _, _ in common.region_rows(spark, tables_dir)]
    entries = read_table(spark, tables_dir, "city_catalog", "city_id", "name", "country", "coord").select(
        "city_id", tidy_name(F.col("name")).alias("name"), normalised_code(F.col("country")).alias("country"), "coord.lat", "coord.lon"
    ).filter((F.col("name") != "") & F.col("country").isin(*codes))
    clusters = catalog_place_clusters(spark, tables_dir).select("city_id", "cluster_id")
    placed = entries.join(clusters, "city_id", "left")
    fields = ("city_id", "name", "country", "lat", "lon")
    places = placed.groupBy(F.coalesce("cluster_id", "city_id").alias("place")).agg(
        F.min_by(F.struct(*fields), "city_id").alias("entry"), F.array_sort(F.collect_list("city_id")).alias("merged_ids")
    )
    use_checkpoint_root(spark)
    rebuilt = places.select("entry.*", "merged_ids").checkpoint()
    write_catalog_json(rebuilt.withColumn("coord", F.struct("lon", "lat")), path or new_work_dir(spark, "catalog") + "/cities.json")
    return rebuilt
