"""Great-circle distance calculations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points, given coordinate columns in degrees.

    The result is exactly 0 for identical points and null if any coordinate is null.
    """
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlng = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(
            F.sqrt(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlng, 2))
        )
    )
