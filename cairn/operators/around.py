"""What lies within a radius on the globe: totals around points, and the connected areas that places form.

Both work with places on the unit sphere in three dimensions, gathered in cubes. The bounds of a cube tell whether
all of its places are within the radius, or none, so only cubes that the radius cuts are looked into. Places
are never paired with all others around them, however dense they lie.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.geo import EARTH_RADIUS_KM, rounded_haversine_km
from cairn.operators.components import connected_components
from cairn.operators.nearest import AXES, length, on_sphere
from cairn.session import staged

#: Each cube is looked into by cutting its sides in so many parts.
PARTS = 4
#: How often the cubes of an area are cut before single places are compared.
CUTS = 3
#: Cubes along the side of a block in which neighbouring cubes meet.
BLOCK = 8


def _reach(km: float) -> tuple[float, float]:
    """Straight distances in globe radii: up to the first, places are surely within `km`; beyond the second, surely not.

    Distances in kilometres count as rounded to three decimals, halves up.
    """
    angle = (math.floor(km * 1000 + 1e-6) + 0.5) / 1000 / EARTH_RADIUS_KM
    near, far = (2 * math.sin(min(angle * (1 + part) / 2, math.pi / 2)) for part in (-1e-6, 1e-6))
    return near, far


def _step(axis: str, side: int) -> Column:
    return F.floor((F.col(axis) + 1) / 2 * side)


def _cube(side: int) -> Column:
    """The cube that holds a place when the globe's diameter is cut into `side` parts."""
    return F.struct(*[_step(a, side).alias(a) for a in AXES])


def _bounds() -> list[Column]:
    return [f(a).alias(f"{end}_{a}") for end, f in (("low", F.min), ("high", F.max)) for a in AXES]


def totals_within(points: DataFrame, targets: DataFrame, km: float) -> DataFrame:
    """Number of targets within `km` of every point, and the total of their values: `point_id, n, total`.

    `points` has `point_id, lat, lng`, `targets` has `lat, lng, value`, in degrees and not null; longitudes wrap
    around. Points without a target in reach have no row. Targets and points at one place are looked up once.
    """
    near, far = _reach(km)
    spots = staged(on_sphere(targets.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))), "around-targets")
    places = staged(on_sphere(points.select("lat", "lng").distinct()), "around-points")
    kept = ["lat", "lng", *AXES]
    # From cubes as wide as the radius down to a sixteenth of it.
    side = max(1, math.floor(2 / far))
    steps = [F.struct(*[F.lit(s).alias(a) for a, s in zip(AXES, step)]) for step in product((-1, 0, 1), repeat=3)]
    found = []
    open_ = (places.select(*kept, F.explode(F.array(*steps)).alias("step"))
             .select(*kept, F.struct(*[(_step(a, side) + F.col(f"step.{a}")).alias(a) for a in AXES]).alias("above")))
    above = side
    for level in (side, side * PARTS, side * PARTS**2):
        cubes = spots.groupBy(_cube(above).alias("above"), _cube(level).alias("cube")).agg(*_bounds(), F.sum("n").alias("n"), F.sum("total").alias("total"))
        # Spark takes rows written many times over for as small as their files and would send them through the driver.
        met = open_.hint("merge").join(cubes, "above")
        least = length([F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES])
        most = length([F.greatest(F.abs(F.col(f"low_{a}") - F.col(a)), F.abs(F.col(a) - F.col(f"high_{a}"))) for a in AXES])
        met = staged(met.filter(least <= far).select(*kept, F.col("cube").alias("above"), "n", "total", (most <= near).alias("whole")), "around-cubes")
        found.append(met.filter("whole").select("lat", "lng", "n", "total"))
        open_, above = met.filter("not whole").select(*kept, "above"), level
    last = spots.select(_cube(above).alias("above"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"), "n", "total")
    found.append(open_.hint("merge").join(last, "above").filter(rounded_haversine_km("lat", "lng", "to_lat", "to_lng") <= km).select("lat", "lng", "n", "total"))
    # Written down, so that the join splits a place with very many points over tasks.
    sums = staged(reduce(DataFrame.union, found).groupBy("lat", "lng").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "around-totals")
    return points.select("point_id", "lat", "lng").join(sums, ["lat", "lng"]).select("point_id", "n", "total")


def _box(spots: DataFrame, side: int, *above: Column) -> DataFrame:
    """Filled cubes with the bounds of the places inside and one of them."""
    return spots.groupBy(*above, _cube(side).alias("cube")).agg(*_bounds(), F.min(F.struct(*AXES)).alias("one"))


def _compared(pairs: DataFrame, near: float, far: float) -> DataFrame:
    """Of pairs of cubes `a` and `b`, those that may hold places in reach of each other, and whether they surely do."""
    least = length([F.greatest(F.col(f"b.low_{x}") - F.col(f"a.high_{x}"), F.col(f"a.low_{x}") - F.col(f"b.high_{x}"), F.lit(0.0)) for x in AXES])
    apart = length([F.col(f"a.one.{x}") - F.col(f"b.one.{x}") for x in AXES])
    return pairs.filter(least <= far).select("node_a", "node_b", F.col("a.cube").alias("cube_a"), F.col("b.cube").alias("cube_b"), (apart <= near).alias("linked"))


def _between(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Of pairs of nodes, those whose ends have different roots; a node without a root is its own."""
    for end in ("node_a", "node_b"):
        pairs = pairs.join(roots.toDF(end, f"root_{end}"), end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    return pairs.filter("root_node_a != root_node_b").drop("root_node_a", "root_node_b")


def connected_areas(places: DataFrame, km: float) -> DataFrame:
    """The area of every place: `place_id, area_id, n_places`.

    Places within `km` of each other share an area, and so do all that can be reached from one another in steps. `places` has
    `place_id` (bigint), `lat` and `lng` in degrees, not null; longitudes wrap around. `area_id` is the smallest place_id of the area.

    The places of a cube whose diagonal is within reach are connected as they are. Two such cubes nearby are connected if any
    places of theirs are; that is looked for in ever smaller cubes, and ends for a pair as soon as one link is found.
    """
    near, far = _reach(km)
    side = math.ceil(2 * math.sqrt(3) / near * (1 + 1e-9))
    spots = staged(on_sphere(places.groupBy("lat", "lng").agg(F.min("place_id").alias("place_id"), F.count(F.lit(1)).alias("n"))), "area-places")
    nodes = staged(spots.groupBy(_cube(side).alias("cube")).agg(
        F.min("place_id").alias("node"), F.sum("n").alias("n"), *_bounds(), F.min(F.struct(*AXES)).alias("one")), "area-cubes")
    width = math.floor(far * side / 2) + 1
    # Each cube meets those around it in its own block of cubes; cubes near the edge of a block also go to the blocks beside it.
    block = F.struct(*[F.floor(F.col(f"cube.{x}") / BLOCK).alias(x) for x in AXES])
    reached = F.array_distinct(F.array(*[F.struct(*[F.floor((F.col(f"cube.{x}") + i * width) / BLOCK).alias(x) for x, i in zip(AXES, step)])
                                         for step in product((-1, 0, 1), repeat=3)]))
    around = reduce(and_, (F.abs(F.col(f"a.cube.{x}") - F.col(f"b.cube.{x}")) <= width for x in AXES))
    boxes = nodes.drop("n")
    pairs = (boxes.select(F.struct("*").alias("a"), block.alias("block")).hint("merge")
             .join(boxes.select(F.struct("*").alias("b"), F.explode(reached).alias("block")), "block").filter(around & (F.col("a.node") < F.col("b.node")))
             .withColumns({"node_a": F.col("a.node"), "node_b": F.col("b.node")}))
    ends, links = ["node_a", "node_b"], []
    for cut in range(CUTS + 1):
        met = staged(_compared(pairs, near, far), "area-pairs")
        linked = met.filter("linked").select(*ends).distinct()
        if cut:
            links.append(linked)
            open_ = met.join(linked, ends, "left_anti").select(*ends, "cube_a", "cube_b")
        else:
            # Most cubes are connected by now, so only pairs between different groups of them are looked into.
            roots = connected_components(linked.toDF("a", "b"))
            links.append(roots.toDF(*ends))
            open_ = staged(_between(met.filter("not linked").drop("linked"), roots), "area-open")
            looked_into = open_.select(F.col("cube_a").alias("cube")).union(open_.select("cube_b")).distinct()
            spots = staged(spots.withColumn("cube", _cube(side)).join(looked_into, "cube", "left_semi").drop("cube"), "area-open-places")
        if cut < CUTS:
            finer = side * PARTS ** (cut + 1)
            inside = staged(_box(spots, finer, _cube(finer // PARTS).alias("above")), "area-parts").select("above", F.struct("*").alias("box"))
            pairs = (open_.join(inside.toDF("cube_a", "a"), "cube_a").join(inside.toDF("cube_b", "b"), "cube_b"))
    single = spots.select(_cube(side * PARTS**CUTS).alias("cube"), F.struct("lat", "lng").alias("at"))
    close = rounded_haversine_km("a.lat", "a.lng", "b.lat", "b.lng") <= km
    links.append(open_.join(single.toDF("cube_a", "a"), "cube_a").join(single.toDF("cube_b", "b"), "cube_b").filter(close).select(*ends).distinct())
    roots = connected_components(reduce(DataFrame.union, links).toDF("a", "b"))
    named = staged(nodes.select("cube", "node", "n").join(roots, "node", "left").select("cube", "n", F.coalesce("root", "node").alias("area_id")), "cube-areas")
    sizes = named.groupBy("area_id").agg(F.sum("n").alias("n_places"))
    areas = staged(named.drop("n").join(sizes, "area_id"), "areas")
    return on_sphere(places).withColumn("cube", _cube(side)).join(areas, "cube").select("place_id", "area_id", "n_places")
