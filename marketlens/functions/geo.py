"""Planar distances used for listing geography."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude used by the market distance features.
KM_PER_DEGREE = 111.0


def center_distance_km(lat: Column, lon: Column, center_lat: Column, center_lon: Column) -> Column:
    """Equirectangular distance in km: longitude degrees shrink with the cosine of the centre latitude."""
    return planar_km(lat - center_lat, lon - center_lon, center_lat)


def planar_km(dlat: Column, dlon: Column, center_lat: Column) -> Column:
    """Length in km of a step in degrees, around the centre latitude."""
    north = dlat * F.lit(KM_PER_DEGREE)
    east = dlon * F.lit(KM_PER_DEGREE) * F.cos(F.radians(center_lat))
    return F.sqrt(north * north + east * east)


def euclidean(dlat: Column, dlon: Column) -> Column:
    """Distance in degrees."""
    return F.sqrt(dlat * dlat + dlon * dlon)
