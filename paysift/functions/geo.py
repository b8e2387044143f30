"""Great-circle distance, elapsed time and travel speed as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MIN_ELAPSED_HOURS = 0.0001


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km, R * 2 * atan2(sqrt(a), sqrt(1-a))."""
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    s_lat = F.sin(half_dlat)
    s_lon = F.sin(half_dlon)
    # Rounding can push a a hair above 1 for near-antipodal points; clamp it.
    a = F.least(s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (s_lon * s_lon), F.lit(1.0))
    central_angle = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.lit(EARTH_RADIUS_KM) * central_angle


def elapsed_hours(t1: Column, t2: Column) -> Column:
    """Absolute hours between two timestamps, at least 0.0001."""
    micros = F.abs(F.unix_micros(t2) - F.unix_micros(t1)).cast("double")
    return F.greatest(micros / F.lit(1e6) / F.lit(3600.0), F.lit(MIN_ELAPSED_HOURS))
