"""Coordinates by place name, and the nearest of many sites.

Both work on lookup tables (postal-code centroids, stores), so the listings
are only joined to a small result and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import trimmed
from ..session import materialize
from .enrich import attach_group_stats

EARTH_RADIUS_KM = 6371.0
PLACE = ["latitude", "longitude"]

# Edge of the smallest search cells, as a chord of the unit sphere (about
# 100 km), and how much larger the cells of each further search are.
FIRST_CELL = 1 / 64
CELL_GROWTH = 4
# From this edge on, neighbouring cells cover the whole sphere.
WHOLE_SPHERE = 2.0


def place_key(c: str | Column) -> Column:
    """A place name without outer white space and letter case; null when blank."""
    name = F.lower(trimmed(c))
    return F.when(name != "", name)


def geocode_places(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the mean centroid of each row's ``city`` and ``state``, and how many there were.

    Adds ``latitude``, ``longitude`` and ``n_codes``; rows without a match
    get null coordinates and 0.
    """
    places = centroids.groupBy(
        place_key("city").alias("_city"), place_key("state_name").alias("_state")
    ).agg(
        F.avg("lat").alias("latitude"),
        F.avg("lng").alias("longitude"),
        F.count(F.lit(1)).alias("n_codes"),
    )
    named = df.withColumns({"_city": place_key("city"), "_state": place_key("state")})
    found = attach_group_stats(named, materialize(places, "places"), ["_city", "_state"])
    return found.withColumn("n_codes", F.coalesce("n_codes", F.lit(0).cast("bigint"))).drop("_city", "_state")


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance by the haversine formula; exactly 0 for equal positions."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), 2)
    return F.asin(F.least(F.sqrt(h), F.lit(1.0))) * (2 * EARTH_RADIUS_KM)


def _cells(edge: float) -> list[Column]:
    """The cube of the given edge that holds a position on the unit sphere."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis / edge) for axis in axes]


def nearest_site(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """For each distinct position the nearest site, however far, and its distance.

    ``positions`` has ``latitude, longitude``; ``sites`` also ``site_id``.
    Among equally near sites the smallest id wins. Returns ``latitude,
    longitude, site_id, distance_km``, with no row for null positions and no
    rows at all without a site.

    Each search looks into the 27 cells around a position. A site found
    within one cell edge is certainly the nearest; the other positions are
    searched again with larger cells, until the cells cover the sphere.
    """
    place = ["latitude", "longitude"]
    sites = materialize(sites.dropna(subset=place).groupBy(*place).agg(F.min("site_id").alias("site_id")), "sites")
    pending = materialize(positions.select(*place).dropna().distinct(), "positions")
    found, edge = [], FIRST_CELL
    while True:
        around = pending
        for axis, cell in enumerate(_cells(edge)):
            around = around.withColumn(f"_c{axis}", F.explode(F.array(cell - 1, cell, cell + 1)))
        placed = sites.select(
            F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"), "site_id",
            *[cell.alias(f"_c{axis}") for axis, cell in enumerate(_cells(edge))],
        )
        distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lng"))
        best = (
            around.join(placed, ["_c0", "_c1", "_c2"])
            .groupBy(*place)
            .agg(F.min(F.struct(distance.alias("distance_km"), "site_id")).alias("_best"))
            .select(*place, "_best.site_id", "_best.distance_km")
        )
        if edge >= WHOLE_SPHERE:
            found.append(best)
            break
        certain = F.col("distance_km") <= F.asin(F.lit(edge / 2)) * (2 * EARTH_RADIUS_KM)
        found.append(materialize(best.where(certain), "nearest-sites"))
        pending = materialize(pending.join(found[-1], place, "left_anti"), "positions")
        if pending.isEmpty():
            break
        edge *= CELL_GROWTH
    return reduce(DataFrame.unionByName, found)


def first_cell(n_sites: int) -> float:
    """The edge of the first cells to search: small enough that not all sites crowd into a few."""
    edge = FIRST_CELL
    while edge * edge * n_sites > 1:
        edge /= CELL_GROWTH
    return edge


def nearest_positions(positions: DataFrame, sites: DataFrame, same: list[str], enough: int) -> DataFrame:
    """For each distinct position the nearest sites that hold ``enough`` rows together.

    Only sites with equal ``same`` columns count. ``sites`` has one row per
    ``same, latitude, longitude``, with ``n_rows``, the rows found there. A
    position gets all sites if they hold fewer rows than asked for. Returns
    ``same, latitude, longitude, site_latitude, site_longitude, distance_km``.

    A position with enough rows of its own needs no search. The others are
    searched in growing cells, as in :func:`nearest_site`; the more sites,
    the smaller the first ones. Tables here have up to a row per postal code
    and value of ``same``, too many to broadcast however small their files.
    """
    cell = [*same, *PLACE]
    here = [F.col(name).alias(f"site_{name}") for name in PLACE]
    sites = materialize(sites.select(*cell, "n_rows"), "sites")
    pending = positions.select(*cell).dropna().distinct()
    own = pending.join(sites.where(F.col("n_rows") >= enough).hint("merge"), cell)
    found = [materialize(own.select(*cell, *here, F.lit(0.0).alias("distance_km")), "own-sites")]
    edge = first_cell(sites.count())
    while True:
        pending = materialize(pending.join(found[-1].hint("merge"), cell, "left_anti"), "positions")
        if pending.isEmpty():
            break
        around = pending
        for axis, at in enumerate(_cells(edge)):
            around = around.withColumn(f"_c{axis}", F.explode(F.array(at - 1, at, at + 1)))
        placed = sites.select(*same, *here, "n_rows", *[at.alias(f"_c{axis}") for axis, at in enumerate(_cells(edge))])
        distance = distance_km(*[F.col(name) for name in (*PLACE, "site_latitude", "site_longitude")])
        near = around.join(placed.hint("merge"), [*same, "_c0", "_c1", "_c2"]).withColumn("distance_km", distance)
        whole = Window.partitionBy(*cell)
        ranked = whole.orderBy("distance_km", "site_latitude", "site_longitude")
        before = F.sum("n_rows").over(ranked.rowsBetween(Window.unboundedPreceding, -1))
        near = near.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= enough)
        near = near.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < enough)
        if edge < WHOLE_SPHERE:
            within = F.asin(F.lit(edge / 2)) * (2 * EARTH_RADIUS_KM)
            near = near.withColumns(
                {"_rows": F.sum("n_rows").over(whole), "_farthest": F.max("distance_km").over(whole)}
            ).where((F.col("_rows") >= enough) & (F.col("_farthest") <= within))
        found.append(materialize(near.select(*found[0].columns), "nearest-sites"))
        if edge >= WHOLE_SPHERE:
            break
        edge *= CELL_GROWTH
    return reduce(DataFrame.unionByName, found)
