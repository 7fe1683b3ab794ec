"""Reverse geocoding of points to areas, implemented as an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from tallyline.functions.geo import is_valid_coordinate
from tallyline.functions.values import all_of
from tallyline.model import POINT
from tallyline.operators.skew import join_lookup
from tallyline.session import materialize

EDGES = ("west", "south", "east", "north")

_CELL_KEY = ("_degrees", "_row", "_column")
_CELL_GROWTH_FACTOR = 4.0


def reverse_geocode(
    points: DataFrame, gazetteer: DataFrame, min_cell_degrees: float = 2.0**-20
) -> DataFrame:
    """Add the ``area_id`` of the smallest gazetteer bounding box containing each point, or null.

    Bounds are inclusive, and a box crosses the antimeridian if west > east. Boxes with a null or
    non-finite bound never match. Size is in square degrees, and ties go to the lowest id.

    Each box is indexed at a grid resolution close to its own size, so large boxes need no more
    cells than small ones; ``min_cell_degrees`` is the finest resolution. Each distinct point then
    probes one cell at every resolution in use.
    """
    boxes = materialize(_get_valid_boxes(gazetteer, min_cell_degrees))
    resolutions = [row[0] for row in boxes.select("_degrees").distinct().collect()]
    point_cells = (
        points.select(*POINT)
        .filter(is_valid_coordinate())
        .distinct()
        .withColumn("_degrees", explode(lit(resolutions).cast("array<double>")))
        .withColumns(
            {"_row": _cell(col("latitude")), "_column": _cell(col("longitude"))}
        )
    )
    matches = join_lookup(point_cells, _explode_to_grid_cells(boxes), _CELL_KEY).filter(
        _contains_point()
    )
    smallest_area_id = F.min(struct("_size", "area_id"))["area_id"].alias("area_id")
    return join_lookup(
        points, matches.groupBy(*POINT).agg(smallest_area_id), POINT, "left"
    )


def _get_valid_boxes(gazetteer: DataFrame, min_cell_degrees: float) -> DataFrame:
    """Return each distinct valid bounding box with its lowest id, size and grid resolution."""
    is_finite = all_of(F.abs(edge) < float("inf") for edge in EDGES)
    boxes = gazetteer.filter(is_finite).filter("south <= north")
    boxes = boxes.groupBy(*EDGES).agg(F.min("area_id").alias("area_id"))
    height = col("north") - col("south")
    width = col("east") - col("west") + when(_crosses_antimeridian(), 360).otherwise(0)
    extent = _clamp(
        greatest(height, width) / _CELL_GROWTH_FACTOR, min_cell_degrees, 360
    )
    resolution = min_cell_degrees * F.pow(
        _CELL_GROWTH_FACTOR, ceil(log(_CELL_GROWTH_FACTOR, extent / min_cell_degrees))
    )
    return boxes.withColumns({"_size": height * width, "_degrees": resolution})


def _explode_to_grid_cells(boxes: DataFrame) -> DataFrame:
    west, east = (_cell(_clamp(col(edge), -180, 180)) for edge in ("west", "east"))
    south, north = (_cell(_clamp(col(edge), -90, 90)) for edge in ("south", "north"))
    first_column = _cell(lit(-180))
    last_column = _cell(lit(180))
    wrapped_columns = array_union(
        sequence(west, last_column), sequence(first_column, east)
    )
    columns = when(_crosses_antimeridian(), wrapped_columns).otherwise(
        sequence(west, east)
    )
    with_grid_rows = boxes.withColumn("_row", explode(sequence(south, north)))
    return with_grid_rows.withColumn("_column", explode(columns))


def _contains_point() -> Column:
    within_west = col("longitude") >= col("west")
    within_east = col("longitude") <= col("east")
    in_lon_range = when(_crosses_antimeridian(), within_west | within_east).otherwise(
        within_west & within_east
    )
    return in_lon_range & col("latitude").between(col("south"), col("north"))


def _crosses_antimeridian() -> Column:
    return col("west") > col("east")


def _cell(degrees: Column) -> Column:
    return floor(degrees / col("_degrees"))


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
