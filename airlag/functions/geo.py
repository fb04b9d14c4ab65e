"""Distances between coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(lat_a: str, long_a: str, lat_b: str, long_b: str) -> Column:
    """Return the haversine distance in miles between two points with coordinates in degrees."""
    phi_a, lambda_a, phi_b, lambda_b = (
        F.radians(name) for name in (lat_a, long_a, lat_b, long_b)
    )
    lat_term = F.sin((phi_b - phi_a) / 2) ** 2
    long_term = F.cos(phi_a) * F.cos(phi_b) * F.sin((lambda_b - lambda_a) / 2) ** 2
    haversine = lat_term + long_term
    # Floating-point error can push the haversine slightly outside [0, 1].
    half_angle = F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return 2 * EARTH_RADIUS_MILES * half_angle
