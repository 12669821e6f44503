"""Column expressions for geographic coordinates, given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

BoxBound = Column | float


def in_bounding_box(
    lat: Column,
    lon: Column,
    south: BoxBound,
    north: BoxBound,
    west: BoxBound,
    east: BoxBound,
) -> Column:
    """Check whether a point is within inclusive bounds; west > east crosses the antimeridian."""
    west, east = F.lit(west), F.lit(east)
    in_wrapped_range = (lon >= west) | (lon <= east)
    return lat.between(south, north) & F.when(west > east, in_wrapped_range).otherwise(
        lon.between(west, east)
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Compute the haversine distance between two structs with ``lat`` and ``lon`` fields."""
    sin_half_dlat = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    cos_lat_product = F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"]))
    haversine = F.least(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon,
        F.lit(1.0),
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))


def cartesian_km(point: Column) -> dict[str, Column]:
    """Convert a struct with ``lat`` and ``lon`` fields to Earth-centred ``x``, ``y`` and ``z``."""
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
