"""Geospatial functions based on a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.text import parse_strictly

EARTH_RADIUS_M = 6_371_000.0


def parse_coordinate(col_name: str, limit: int) -> Column:
    """Parse a plain decimal coordinate; return null if malformed or outside ``[-limit, limit]``."""
    coordinate = parse_strictly(F.col(col_name), r"-?\d+(?:\.\d+)?", "double")
    return F.when(F.abs(coordinate) <= limit, coordinate)


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, rounded to the nanometre.

    A grid on these coordinates avoids the antimeridian discontinuity and the polar singularities.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    unit_vector = {
        "x": F.cos(phi) * F.cos(lam),
        "y": F.cos(phi) * F.sin(lam),
        "z": F.sin(phi),
    }
    return {
        axis: F.rint(value * (EARTH_RADIUS_M * 1e9)) / 1e9
        for axis, value in unit_vector.items()
    }


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))
