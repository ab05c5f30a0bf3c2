"""Stations that stand close together, and the sites they form.

Positions become points on a sphere in three dimensions, and space is cut into
cubes as wide as the greatest distance. Two points within that distance lie in
the same cube or in neighbouring ones, so each station is only compared with
those there. The poles and the 180th meridian are places like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotyard.session import shared_dir

EARTH_RADIUS_METRES = 6_371_000
NEARBY_METRES = 500.0

_AXES = ("x", "y", "z")


def station_positions(rows: DataFrame) -> DataFrame:
    """``id, lon, lat``: each station's mean position over its rows with a valid one."""
    return (rows.where(F.col("id").isNotNull() & F.col("lon").between(-180, 180)
                       & F.col("lat").between(-90, 90))
            .groupBy("id").agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat")))


def _points(positions: DataFrame, metres: float) -> DataFrame:
    lon, lat = F.radians("lon"), F.radians("lat")
    point = positions.select("id", (EARTH_RADIUS_METRES * F.cos(lat) * F.cos(lon)).alias("x"),
                             (EARTH_RADIUS_METRES * F.cos(lat) * F.sin(lon)).alias("y"),
                             (EARTH_RADIUS_METRES * F.sin(lat)).alias("z"))
    # Slightly wider cubes, so that rounding never puts a close pair two cubes apart.
    return point.select("*", *[F.floor(F.col(a) / (metres * 1.0001)).alias(f"cell_{a}") for a in _AXES])


def _surface_metres(chord: Column) -> Column:
    """Distance along the sphere between two points a straight ``chord`` apart."""
    return 2 * EARTH_RADIUS_METRES * F.asin(F.least(chord / (2 * EARTH_RADIUS_METRES), F.lit(1.0)))


def nearby_stations(positions: DataFrame, metres: float = NEARBY_METRES) -> DataFrame:
    """Pairs of different stations at most ``metres`` apart: ``id_a`` (smaller), ``id_b``, ``distance_m``.

    Each station looks into its own cube and the 26 around it. The work grows
    with the stations and the pairs found, not with all pairs.
    """
    points = _points(positions, metres)
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    looking = points
    for axis in _AXES:
        looking = (looking.withColumn("step", F.explode(steps))
                   .withColumn(f"cell_{axis}", F.col(f"cell_{axis}") + F.col("step")).drop("step"))
    one, other = looking.alias("a"), points.alias("b")
    same_cell = [F.col(f"a.cell_{axis}") == F.col(f"b.cell_{axis}") for axis in _AXES]
    chord = F.sqrt(sum(((F.col(f"a.{axis}") - F.col(f"b.{axis}")) ** 2 for axis in _AXES), F.lit(0.0)))
    return (one.join(other, [*same_cell, F.col("a.id") < F.col("b.id")])
            .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                    _surface_metres(chord).alias("distance_m"))
            .where(F.col("distance_m") <= metres))


def _to_smallest_above(links: DataFrame) -> DataFrame:
    """Ties each id's larger neighbours to the smallest id next to it, or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("root").alias("a"), "b").where("a < b").distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Ties each id and its smaller neighbours to the smallest of them. ``links`` have a < b."""
    least = links.groupBy("b").agg(F.min("a").alias("root"))
    moved = links.join(least, "b")
    return (moved.select(F.col("root").alias("a"), F.col("a").alias("b"))
            .union(moved.select("root", "b")).where("a < b").distinct())


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, group_id`` for every id in ``links`` (``a, b``): the smallest id it is linked with,
    directly or through others.

    The two steps alternate until every id is tied to its group's smallest id
    alone. A chain shortens by a constant factor in each round, so long
    chains take few rounds. Each round is checkpointed.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .where("a < b").distinct().checkpoint(eager=True))
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        links = _to_smallest_below(_to_smallest_above(links)).checkpoint(eager=True)
    return (links.select(F.col("b").alias("id"), F.col("a").alias("group_id"))
            .union(links.select("a", "a").distinct()))


def station_sites(positions: DataFrame, metres: float = NEARBY_METRES) -> DataFrame:
    """Per station its site: ``id, site_id, site_stations``.

    Stations at most ``metres`` apart share a site, also through a chain of
    others. A site is named after its smallest station id.
    """
    pairs = nearby_stations(positions, metres).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    sites = (positions.select("id").join(linked_groups(pairs), "id", "left")
             .select("id", F.coalesce("group_id", "id").alias("site_id")))
    sizes = sites.groupBy("site_id").agg(F.count(F.lit(1)).alias("site_stations"))
    return sites.join(sizes, "site_id").select("id", "site_id", "site_stations")
