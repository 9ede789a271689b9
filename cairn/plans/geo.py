"""Distance jobs over coordinate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.functions.geo import EARTH_RADIUS_KM, add_distance
from cairn.sources.tables import read_table


def coord_pair_distance(spark: SparkSession, base: str, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Each coordinate pair with its haversine distance in km, rounded to 3 decimals (halves up)."""
    pairs = read_table(spark, base, "coord_pairs").select("pair_id", "lat1", "lng1", "lat2", "lng2")
    return add_distance(pairs, radius_km=radius_km)


COORD_PAIR_DISTANCE_SQL = """
SELECT pair_id, lat1, lng1, lat2, lng2,
       floor(2 * 6371.393 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) * 1000 + 0.5) / 1000 AS km
FROM (SELECT *, power(sin(radians(lat1 - lat2) / 2), 2)
                + cos(radians(lat1)) * cos(radians(lat2)) * power(sin(radians(lng1 - lng2) / 2), 2) AS h
      FROM coord_pairs)
"""
