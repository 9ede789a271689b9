"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import col_of

# Mean earth radius in kilometres that the distance jobs are defined with.
EARTH_RADIUS_KM = 6371.393


def round_half_up(c: Column | str, digits: int = 3) -> Column:
    """Round to `digits` decimals with halves rounded up: floor(x * 10^d + 0.5) / 10^d."""
    scale = 10.0 ** digits
    return F.floor(col_of(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The square-root argument is capped at 1 so rounding error can never push
    asin out of its domain; a NULL coordinate gives NULL.
    """
    phi1, phi2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dphi = phi1 - phi2
    dlambda = F.radians(col_of(lng1)) - F.radians(col_of(lng2))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlambda / 2), 2)
    capped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(capped))


def rounded_haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM,
                         digits: int = 3) -> Column:
    """Haversine distance rounded half up, the form every distance report uses."""
    return round_half_up(haversine_km(lat1, lng1, lat2, lng2, radius_km), digits)


def add_distance(df, lat1="lat1", lng1="lng1", lat2="lat2", lng2="lng2", out="km",
                 radius_km: float = EARTH_RADIUS_KM):
    """Append the rounded great-circle distance of each coordinate pair."""
    return df.withColumn(out, rounded_haversine_km(lat1, lng1, lat2, lng2, radius_km))
