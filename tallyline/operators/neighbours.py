"""Exact nearest neighbours on the sphere, with near-linear cost at any point density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tallyline.functions.geo import great_circle_distance, to_cartesian, z_order
from tallyline.model import POINT
from tallyline.operators.ordering import first_rows
from tallyline.operators.skew import join_lookup, salted_join
from tallyline.session import materialize

_AXES = ("x", "y", "z")
_GROWTH_FACTOR = 4.0
# Tolerance in metres added to every search radius, well above any floating-point error.
_MARGIN = 1e-6


def nearest_neighbours(
    points: DataFrame, key: str, k: int, max_distance: float
) -> DataFrame:
    """Return up to ``k`` nearest neighbours of each row within ``max_distance`` metres.

    ``points`` must have a unique ``key`` and a valid ``latitude`` and ``longitude``. The result
    has ``key``, ``neighbour_rank``, ``neighbour_id`` and ``distance_m``; ties go to the lower key.

    Comparing all points in a grid cell of size ``max_distance`` is quadratic in dense areas, so:

    1. Group rows with equal coordinates into one site, keeping only the ``k + 1`` lowest keys.
    2. Bound the distance to each site's k-th nearest site using its Z-order curve neighbours.
    3. Search only that radius around each site, in a grid with cells of about that size.
    """
    normalized = points.select(
        col(key).alias("id"), "latitude", _normalize_longitude().alias("longitude")
    )
    candidates = first_rows(normalized, POINT, ["id"], k + 1, "place")
    sites = candidates.groupBy(*POINT).agg(collect_list("id").alias("ids"))
    sites = materialize(_with_search_radius(sites, k, max_distance))

    nearest = first_rows(
        _find_neighbours_in_radius(sites), POINT, ["distance", "id"], k + 1, "place"
    )
    matches = sort_array(collect_list(struct("distance", "id"))).alias("found")
    neighbours = F.slice(
        F.filter("found", lambda other: other["id"] != col("id")), 1, k
    )
    return (
        join_lookup(normalized, nearest.groupBy(*POINT).agg(matches), POINT)
        .select("id", posexplode(neighbours).alias("index", "other"))
        .select(
            col("id").alias(key),
            (col("index") + 1).alias("neighbour_rank"),
            col("other.id").alias("neighbour_id"),
            col("other.distance").alias("distance_m"),
        )
    )


def _normalize_longitude() -> Column:
    """Normalize the longitude to 0 at the poles and 180 on the antimeridian."""
    longitude = col("longitude")
    return (
        when(F.abs("latitude") == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


def _with_search_radius(sites: DataFrame, k: int, max_distance: float) -> DataFrame:
    """Add ``reach``: a search radius containing ``k`` other sites, or else ``max_distance``.

    Any ``k`` sites give a valid upper bound, so the Z-order curve can be partitioned anywhere.
    """
    partitioned = (
        sites.withColumn("curve", z_order())
        .repartitionByRange("curve")
        .withColumn("stretch", spark_partition_id())
    )
    point = struct(*POINT)
    window = Window.partitionBy("stretch").orderBy("curve").rowsBetween(-k, k)
    distances = sort_array(
        transform("around", lambda other: great_circle_distance(point, other))
    )
    return partitioned.withColumn("around", collect_list(point).over(window)).select(
        *POINT,
        "ids",
        to_cartesian().alias("position"),
        least(get(distances, k) + _MARGIN, lit(float(max_distance))).alias("reach"),
    )


def _find_neighbours_in_radius(sites: DataFrame) -> DataFrame:
    """Return the ``id`` and ``distance`` of every key in each site's radius, including its own."""
    radius = col("reach") + _MARGIN
    cell_size = F.pow(_GROWTH_FACTOR, "level")
    queries = sites.withColumn(
        "level", ceil(log(_GROWTH_FACTOR, 2 * radius)).cast("int")
    )
    levels = [row[0] for row in queries.select("level").distinct().collect()]
    targets = sites.withColumn("level", explode(lit(levels).cast("array<int>")))
    for axis in _AXES:
        coord = col("position")[axis]
        cell_range = sequence(
            floor((coord - radius) / cell_size), floor((coord + radius) / cell_size)
        )
        queries = queries.withColumn(axis, explode(cell_range))
        targets = targets.withColumn(axis, floor(coord / cell_size))

    join_keys = ["level", *_AXES]
    pairs = salted_join(
        targets.select(*join_keys, struct(*POINT).alias("target"), "ids"),
        queries.select(*join_keys, *POINT, "reach"),
        join_keys,
    )
    distances = pairs.withColumn(
        "distance", great_circle_distance(struct(*POINT), col("target"))
    )
    return distances.filter("distance <= reach").select(
        *POINT, "distance", explode("ids").alias("id")
    )
