"""Geospatial expressions: coordinate validation, spherical distance and equal-area projection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyline.functions.values import ColumnOrName, as_column

GEOGRAPHIC_SRID = 4326

# SRID 2163: spherical Lambert azimuthal equal-area. Radius is in metres, centre in degrees.
EQUAL_AREA_SRID = 2163
SPHERE_RADIUS = 6370997.0
CENTRE_LATITUDE = 45.0
CENTRE_LONGITUDE = -100.0


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def has_known_location(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether coordinates are valid and not (0, 0), which sources use for "unknown"."""
    is_placeholder = (as_column(latitude) == 0) & (as_column(longitude) == 0)
    return is_valid_coordinate(latitude, longitude) & ~is_placeholder


def make_point(x: ColumnOrName, y: ColumnOrName, srid: int = GEOGRAPHIC_SRID) -> Column:
    """Build a ``struct<x, y, srid>`` point. For geographic coordinates, x is the longitude."""
    return struct(
        as_column(x).cast("double").alias("x"),
        as_column(y).cast("double").alias("y"),
        lit(srid).alias("srid"),
    )


def project_point(point: ColumnOrName) -> Column:
    """Project a point from degrees to SRID 2163 metres.

    Returns null for invalid coordinates and at the centre's antipode, which is a singularity.
    The formula is from Snyder, "Map Projections: A Working Manual", chapter 24.
    """
    longitude = as_column(point)["x"]
    latitude = as_column(point)["y"]
    centre_lat = radians(lit(CENTRE_LATITUDE))
    lat_rad = radians(latitude)
    delta_lon = radians(longitude - CENTRE_LONGITUDE)
    denominator = (
        1
        + sin(centre_lat) * sin(lat_rad)
        + cos(centre_lat) * cos(lat_rad) * cos(delta_lon)
    )
    scale = SPHERE_RADIUS * sqrt(try_divide(lit(2.0), denominator))
    x = scale * cos(lat_rad) * sin(delta_lon)
    y = scale * (
        cos(centre_lat) * sin(lat_rad) - sin(centre_lat) * cos(lat_rad) * cos(delta_lon)
    )
    is_antipode = (latitude == -CENTRE_LATITUDE) & (longitude == CENTRE_LONGITUDE + 180)
    is_defined = (
        is_valid_coordinate(latitude, longitude) & ~is_antipode & (denominator > 0)
    )
    return when(is_defined, make_point(x, y, EQUAL_AREA_SRID))


def great_circle_distance(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two ``latitude``/``longitude`` structs."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    haversine = sin_half_dlat * sin_half_dlat + cos_lat_product * (
        sin_half_dlon * sin_half_dlon
    )
    return 2 * SPHERE_RADIUS * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))


def chord_length(distance: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * SPHERE_RADIUS * math.sin(min(distance / SPHERE_RADIUS, math.pi) / 2)


def to_cartesian(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Convert to a geocentric ``struct<x, y, z>`` in metres, avoiding coordinate wraparound."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (SPHERE_RADIUS * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (SPHERE_RADIUS * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (SPHERE_RADIUS * sin(lat_rad)).alias("z"),
    )


def z_order(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Build a Z-order (Morton) sort key that approximately preserves spatial locality."""
    radix = 2**26
    grid_row = floor((as_column(latitude) + 90) / 512 * radix**2)
    grid_col = floor((as_column(longitude) + 180) / 512 * radix**2)

    def interleave_bits(odd: Column, even: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        odd, even = (conv(F.bin(bits), 4, 10).cast("bigint") for bits in (odd, even))
        return 2 * odd + even

    return struct(
        interleave_bits(floor(grid_row / radix), floor(grid_col / radix)).alias(
            "coarse"
        ),
        interleave_bits(grid_row % radix, grid_col % radix).alias("fine"),
    )
