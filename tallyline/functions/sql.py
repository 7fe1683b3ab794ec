"""Register time functions, geospatial functions and temporary views for use in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.geo import (
    CENTRE_LATITUDE,
    CENTRE_LONGITUDE,
    EQUAL_AREA_SRID,
    SPHERE_RADIUS,
)
from tallyline.functions.times import BUCKET_ORIGIN

_CENTRE_LAT_RADIANS = f"radians({CENTRE_LATITUDE}D)"
_LAT_RADIANS = "radians(latitude)"
_DELTA_LON_RADIANS = f"radians(longitude - ({CENTRE_LONGITUDE}D))"
_SCALE_DENOMINATOR = f"(1 + sin({_CENTRE_LAT_RADIANS}) * sin({_LAT_RADIANS}) + cos({_CENTRE_LAT_RADIANS}) * cos({_LAT_RADIANS}) * cos({_DELTA_LON_RADIANS}))"
_SCALE = f"{SPHERE_RADIUS}D * sqrt(try_divide(2, {_SCALE_DENOMINATOR}))"

# SQL UDF bodies keyed by signature. Catalyst inlines them, so there is no call overhead.
SQL_FUNCTIONS = {
    "time_bucket(width INTERVAL DAY TO SECOND, moment TIMESTAMP) RETURNS TIMESTAMP": f"""
        timestamp_micros(unix_micros(moment) - pmod(
            unix_micros(moment) - unix_micros(TIMESTAMP '{BUCKET_ORIGIN.isoformat()}'),
            unix_micros(timestamp_micros(0) + width)))
    """,
    "shift_time(moment TIMESTAMP, span INTERVAL DAY TO SECOND) RETURNS TIMESTAMP": """
        timestamp_micros(unix_micros(moment) + unix_micros(timestamp_micros(0) + span))
    """,
    "project_point(longitude DOUBLE, latitude DOUBLE) "
    "RETURNS STRUCT<x: DOUBLE, y: DOUBLE, srid: INT>": f"""
        CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 AND {_SCALE_DENOMINATOR} > 0
                  AND NOT (latitude = {-CENTRE_LATITUDE} AND longitude = {CENTRE_LONGITUDE + 180})
        THEN named_struct(
            'x', {_SCALE} * cos({_LAT_RADIANS}) * sin({_DELTA_LON_RADIANS}),
            'y', {_SCALE} * (cos({_CENTRE_LAT_RADIANS}) * sin({_LAT_RADIANS})
                             - sin({_CENTRE_LAT_RADIANS}) * cos({_LAT_RADIANS}) * cos({_DELTA_LON_RADIANS})),
            'srid', {EQUAL_AREA_SRID})
        END
    """,
}


def register_functions(spark: SparkSession) -> None:
    """Register ``time_bucket``, ``shift_time`` and ``project_point`` as temporary SQL functions."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under the given name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
