"""Coordinate parsing (in degrees) and distance calculations on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from scorepath.functions.numbers import parse_decimal

EARTH_RADIUS_KM = 6371.0  # Mean radius


def parse_latitude(column: str) -> Column:
    """Parse a decimal latitude, returning null if it is malformed or outside [-90, 90]."""
    return parse_decimal(column, limit=90)


def parse_longitude(column: str) -> Column:
    """Parse a decimal longitude, returning null if it is malformed or outside [-180, 180]."""
    return parse_decimal(column, limit=180)


def haversine_km(
    lat_a: Column,
    lon_a: Column,
    lat_b: Column,
    lon_b: Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    lat_term = sin(radians(lat_b - lat_a) / 2)
    lon_term = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    # Rounding can push antipodal points just above 1, where asin is NaN. Clamping with least() would turn null into 1.
    return 2 * radius_km * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))


def to_cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which need no special handling at the poles or date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }
