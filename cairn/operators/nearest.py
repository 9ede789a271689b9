"""Nearest neighbours on the globe, for all points of a table at once.

Places become points on the unit sphere in three dimensions, where neither the 180° meridian nor
the poles are special. The targets are sorted into cubes inside cubes. The search goes down level by
level: of the cubes still open for a point, those that lie further away than a target already known
are given up, so a dense cube costs no more than a sparse one, and far targets are found like near ones.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geo import rounded_haversine_km
from cairn.session import staged

#: Powers of two by which the sides of the cubes divide the globe's diameter; the last are 12 m wide.
LEVELS = (2, 5, 8, 11, 14, 17, 20)
AXES = ("x", "y", "z")
# Distances in radii that rounding can't tell apart: some micrometres.
_MARGIN = 1e-12


def on_sphere(df: DataFrame) -> DataFrame:
    """Add the coordinates `x, y, z` on the unit sphere of places in degrees, `lat` and `lng`."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def cube_number(level: int, place: str = "") -> Column:
    """Number of the cube of a level that holds a place."""
    side = 1 << level
    steps = [F.least(F.floor((F.col(f"{place}{a}") + 1) / 2 * side), F.lit(side - 1)) for a in AXES]
    return (steps[0] * side + steps[1]) * side + steps[2]


def _cubes(finest: DataFrame, level: int, above: int) -> DataFrame:
    """Filled cubes of a level with the cube `above` that holds each, the bounds of what is inside, and one target."""
    bounds = [f(f"{end}_{a}").alias(f"{end}_{a}") for end, f in (("low", F.min), ("high", F.max)) for a in AXES]
    return finest.groupBy(cube_number(above, "one.").alias("above"), cube_number(level, "one.").alias("cube")).agg(*bounds, F.min("one").alias("one"))


def length(steps: list[Column]) -> Column:
    return F.sqrt(reduce(add, (s * s for s in steps)))


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest target of every point: `point_id, km, target_id`.

    Both tables have an id column first (`point_id`, `target_id`), then `lat` and `lng` in degrees, not null; longitudes
    wrap around. `km` is the rounded great-circle distance; of targets at the same km the smallest id
    is returned. Without targets there are no rows.
    """
    spots = staged(on_sphere(targets.groupBy("lat", "lng").agg(F.min("target_id").alias("target_id"))), "nearest-targets")
    one = F.struct(*AXES)
    finest = staged(spots.groupBy(cube_number(LEVELS[-1]).alias("cube")).agg(
        *[f(a).alias(f"{end}_{a}") for end, f in (("low", F.min), ("high", F.max)) for a in AXES], F.min(one).alias("one")), "nearest-cubes")
    # The coarsest cubes are 64 at most.
    top = [row.cube for row in finest.select(cube_number(LEVELS[0], "one.").alias("cube")).distinct().collect()]
    start = on_sphere(points.select("point_id", F.col("lat").alias("lat"), F.col("lng").alias("lng")))
    near = start.withColumn("cube", F.explode(F.array(*map(F.lit, top)).cast("array<bigint>")))
    kept = ["point_id", "lat", "lng", *AXES, "cube"]
    for above, level in zip(LEVELS, LEVELS[1:]):
        inside = near.withColumnRenamed("cube", "above").join(_cubes(finest, level, above), "above")
        least = length([F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES])
        known = F.min(length([F.col(a) - F.col(f"one.{a}") for a in AXES])).over(Window.partitionBy("point_id"))
        near = inside.withColumns({"least": least, "known": known}).filter(F.col("least") <= F.col("known") + _MARGIN).select(*kept)
    last = spots.select(cube_number(LEVELS[-1]).alias("cube"), "target_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    found = near.join(last, "cube").select("point_id", F.struct(rounded_haversine_km("lat", "lng", "to_lat", "to_lng").alias("km"), "target_id").alias("to"))
    return found.groupBy("point_id").agg(F.min("to").alias("to")).select("point_id", "to.km", "to.target_id")
