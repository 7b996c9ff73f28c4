"""Distance joins between points on a sphere, without comparing all pairs.

Points are placed in a grid of cubes around the sphere, each a little wider
than twice the straight line between two points a search radius r apart. What
lies within r of a query point then touches at most two cubes along each axis,
so the point asks eight of them at most, at the poles and the date line too.
Candidate pairs are therefore local, and every point within r is guaranteed
to be among a point's candidates.
"""
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import EARTH_RADIUS_KM, haversine_km
from tessera.sources.storage import checkpoint_root

# Search radii, in km, tried in turn by the nearest-neighbour search; the
# last one covers the whole sphere.
NEAREST_RADII_KM = (1.0, 5.0, 25.0, 100.0, 400.0, 1600.0, 6400.0, math.pi * EARTH_RADIUS_KM)


def _reach(radius_km: float) -> float:
    """The straight line between two points ``radius_km`` apart on a sphere of
    radius 1, and a little more than rounding can add to it."""
    return 2.0 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-9


def _position() -> dict[str, Column]:
    """Where ``lat, lon`` lies on a sphere of radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def pairs_within(points: DataFrame, radius_km: float, queries: DataFrame | None = None) -> DataFrame:
    """``(id, other_id, distance_km)`` for every query point and every other
    point within ``radius_km`` (``id != other_id``).

    ``points`` and ``queries`` have columns ``id, lat, lon`` in degrees;
    queries default to the points themselves.
    """
    reach = _reach(radius_km)
    size = 2.001 * reach
    placed = points.select(
        F.col("id").alias("other_id"),
        F.col("lat").alias("other_lat"),
        F.col("lon").alias("other_lon"),
        *(F.floor(at / size).alias(axis) for axis, at in _position().items()),
    )
    asks = (points if queries is None else queries).select("id", "lat", "lon")
    for axis, at in _position().items():
        cells = F.array_distinct(F.array(F.floor((at - reach) / size), F.floor((at + reach) / size)))
        asks = asks.withColumn(axis, F.explode(cells))
    dist = haversine_km("lat", "lon", "other_lat", "other_lon")
    # Spark does not count the rows that explode adds, so it would take the
    # asks for small and broadcast them.
    return (
        asks.hint("merge").join(placed, ["x", "y", "z"])
        .where(F.col("id") != F.col("other_id"))
        .select("id", "other_id", dist.alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )


def nearest_neighbours(points: DataFrame, radii_km: tuple[float, ...] = NEAREST_RADII_KM) -> DataFrame:
    """For each point, the nearest other point: ``(id, nearest_id, distance_km)``,
    ties broken by the smaller id. Points without any other point get no row.

    The search widens through ``radii_km``. A point is settled at the first
    radius with any other point inside it, which is then certainly its
    nearest; only unsettled points go on to the next, wider radius.
    """
    checkpoint_root(points.sparkSession)
    remaining = points.select("id", "lat", "lon")
    found = None
    for radius in radii_km:
        near = pairs_within(points, radius, queries=remaining)
        best = near.groupBy("id").agg(F.min(F.struct("distance_km", "other_id")).alias("_b")).select(
            "id", F.col("_b.other_id").alias("nearest_id"), F.col("_b.distance_km").alias("distance_km")
        )
        # Each level is checkpointed so later levels do not recompute it, nor
        # the joins that led to it.
        best = best.checkpoint()
        found = best if found is None else found.unionByName(best)
        # The settled points can be most of the table: too many to broadcast.
        remaining = remaining.join(best.select("id").hint("merge"), "id", "left_anti").checkpoint()
        # Stop once every point is settled (a cheap check: the others are
        # checkpointed).
        if remaining.isEmpty():
            break
    return found
