"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_gps_fix(lat: Column, lon: Column) -> Column:
    """Check whether the phone had a GPS fix. Without one it logs (0, 0), an out-of-range value, NaN or null."""
    return (
        lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ((lat != 0.0) | (lon != 0.0))
    )


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle (haversine) distance between two points given in degrees."""
    sin_dlat = F.sin(F.radians(lat1 - lat2) / 2)
    sin_dlon = F.sin(F.radians(lon1 - lon2) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_dlon * sin_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1.0, 1.0).otherwise(haversine)))
    )
