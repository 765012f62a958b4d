"""Nearest neighbours on a sphere, found in widening rings instead of over all pairs.

Places become points of the unit sphere in space, so there are no poles and no
date line to treat apart, and cubic cells of one edge length cover them.  A
place looks for neighbours in its own cell and the 26 around it; it is done
once enough of them lie within one edge length, since nothing outside those
cells can be closer.  The others go on with cells four times as long.

The work stays in proportion to the number of places, however they lie:

* The first cells are small enough to hold few places each.
* A place goes on only while it has few neighbours within its ring, so a
  larger cell holds only a bounded number of places that still look around,
  even if it also holds a crowded city.
* Equal coordinates are one place, which offers only as many of its ids as
  anyone could need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.session import use_checkpoint_root

# Edge lengths are powers of four times the sphere's radius; the largest cell meets every point.
SMALLEST, LARGEST = -11, 1


def _cell(level: int) -> list[Column]:
    return [F.floor(F.col(c) / float(4**level)).alias(f"c{c}") for c in ("x", "y", "z")]


def _half_chord_squared(a: str, b: str) -> Column:
    """Rises with the great-circle distance and is exact for near places."""
    dlat, dlon = (F.sin((F.radians(f"{b}.{c}") - F.radians(f"{a}.{c}")) / 2) for c in ("lat", "lon"))
    return dlat * dlat + F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat")) * dlon * dlon


def _first_level(places: DataFrame, k: int) -> int:
    """The smallest cells of which one holds more than ``k`` places."""
    levels = range(SMALLEST, LARGEST)
    cells = places.select(F.explode(F.array(*[F.struct(F.lit(level).alias("level"), *_cell(level)) for level in levels])).alias("cell"))
    crowded = cells.groupBy("cell").count().filter(F.col("count") > k).agg(F.min("cell.level")).first()[0]
    return LARGEST if crowded is None else crowded


def nearest_places(points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other points of each of ``points(id, lat, lon)``, in degrees.

    Returns ``id`` and ``neighbour_id``; of equally distant points the smaller
    id comes first.  With fewer than ``k`` other points all are returned.  Ids
    must be distinct and coordinates present.
    """
    use_checkpoint_root(points.sparkSession)
    lat, lon = F.radians("lat"), F.radians("lon")
    in_place = Window.partitionBy("lat", "lon").orderBy("id")
    # A point needs at most k others, so k + 1 ids of a place serve everybody.
    offered = points.select("id", "lat", "lon", F.row_number().over(in_place).alias("n")).filter(F.col("n") <= k + 1)
    places = (
        offered.groupBy("lat", "lon").agg(F.min("id").alias("place"), F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}).checkpoint()
    )
    open_places, found = places, None
    around = F.array(*[F.lit(float(d)) for d in (-1, 0, 1)])
    for level in range(_first_level(places, k), LARGEST + 1):
        rings = open_places.select("place", "lat", "lon", *_cell(level))
        for c in ("cx", "cy", "cz"):
            rings = rings.withColumn("step", F.explode(around)).withColumn(c, (F.col(c) + F.col("step")).cast("long")).drop("step")
        near = rings.alias("a").join(places.select(F.col("place").alias("other"), "lat", "lon", "ids", *_cell(level)).alias("b"), ["cx", "cy", "cz"])
        each = near.select("a.place", _half_chord_squared("a", "b").alias("far"), F.explode("b.ids").alias("id"))
        rank = F.row_number().over(Window.partitionBy("place").orderBy("far", "id"))
        lists = (
            each.withColumn("n", rank).filter(F.col("n") <= k + 1).groupBy("place")
            .agg(F.sort_array(F.collect_list(F.struct("far", "id"))).alias("near")).checkpoint()
        )
        # A whole ring less a rounding error; cells of the last level leave nobody out.
        enough = (F.size("near") > k) & (F.element_at("near", -1)["far"] <= (4.0**level / 2) ** 2 * (1 - 1e-9))
        done = lists if level == LARGEST else lists.filter(enough)
        found = done if found is None else found.unionByName(done)
        if level < LARGEST:
            open_places = places.join(lists.filter(~enough).select("place"), "place", "left_semi")
            if open_places.isEmpty():
                break
    own = points.join(places.select("lat", "lon", "place"), ["lat", "lon"]).join(found, "place")
    others = F.slice(F.filter(F.col("near")["id"], lambda other: other != F.col("id")), 1, k)
    return own.select("id", F.explode(others).alias("neighbour_id"))
