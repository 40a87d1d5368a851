"""Geospatial functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, regexp_extract, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def parse_latitude(text: Column) -> Column:
    """Parse text like '41.58N' into degrees north; null for any other format."""
    return _parse_degrees(text, "N", "S")


def parse_longitude(text: Column) -> Column:
    """Parse text like '97.02W' into degrees east; null for any other format."""
    return _parse_degrees(text, "E", "W")


def _parse_degrees(text: Column, pos_suffix: str, neg_suffix: str) -> Column:
    digits = regexp_extract(text, rf"\A(\d+(?:\.\d+)?)[{pos_suffix}{neg_suffix}]\z", 1)
    return digits.try_cast("double") * when(text.endswith(neg_suffix), -1).otherwise(1)


def is_on_earth(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def cartesian_km(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to Earth-centred x, y and z, which avoids edge cases at the poles and date line."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = [
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    ]
    return [EARTH_RADIUS_KM * component for component in unit_vector]
