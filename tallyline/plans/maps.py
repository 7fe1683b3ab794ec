"""Geospatial case queries: area rollups, grid totals, nearest neighbours and outbreak clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from tallyline.functions.geo import has_known_location, is_valid_coordinate
from tallyline.functions.times import day_bucket
from tallyline.model import POINT, TIME
from tallyline.operators.areas import reverse_geocode
from tallyline.operators.buckets import get_latest_values
from tallyline.operators.columns import project_points
from tallyline.operators.graph import find_ancestors
from tallyline.operators.joins import join_dimension
from tallyline.operators.linkage import cluster_by_distance
from tallyline.operators.neighbours import nearest_neighbours
from tallyline.operators.skew import join_lookup, with_group_aggregates
from tallyline.session import materialize
from tallyline.sources.tables import load_table

NEARBY_METRES = 25_000

_AREA = ("area_id", "layer", "area_name")


def reverse_geocode_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reverse-geocode each report offline to the smallest administrative area containing it."""
    reports = load_table(spark, sf_dir, "daily_reports").select("report_id", *POINT)
    gazetteer = load_table(spark, sf_dir, "gazetteer")
    geocoded = reverse_geocode(reports.filter(is_valid_coordinate()), gazetteer)
    report_areas = geocoded.select("report_id", "area_id").distinct()
    with_names = join_lookup(
        report_areas, gazetteer.select(*_AREA), ["area_id"], "left"
    )
    return with_names.select("report_id", *_AREA)


def area_hierarchy_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the latest confirmed totals per area, including locations in descendant areas."""
    totals = load_table(spark, sf_dir, "location_totals")
    gazetteer = load_table(spark, sf_dir, "gazetteer")
    geocoded = reverse_geocode(load_table(spark, sf_dir, "locations"), gazetteer)
    latest_totals = get_latest_values(totals, ["loc_id"], TIME, ["confirmed_total"])
    direct_totals = materialize(
        join_dimension(
            latest_totals, geocoded.filter("area_id IS NOT NULL"), "loc_id", ["area_id"]
        )
        .groupBy(col("area_id").alias("node"))
        .agg(count("*").alias("locations"), F.sum("confirmed_total").alias("confirmed"))
    )
    direct_count = when(col("node") == col("ancestor"), col("locations")).otherwise(0)
    rolled_up = (
        find_ancestors(
            direct_totals.select("node"), gazetteer.select("area_id", "parent_id")
        )
        .join(direct_totals, "node")
        .groupBy(col("ancestor").alias("area_id"))
        .agg(
            F.sum("locations").alias("location_count"),
            F.sum(direct_count).alias("direct_count"),
            F.sum("confirmed").alias("confirmed"),
        )
    )
    return gazetteer.select(*_AREA).join(rolled_up, "area_id")


def equal_area_grid_totals(
    spark: SparkSession, sf_dir: str, cell_metres: int = 100_000
) -> DataFrame:
    """Aggregate weekly cumulative totals on an equal-area grid so that map cells are comparable."""
    points = project_points(
        load_table(spark, sf_dir, "locations").filter(has_known_location())
    )
    cell_cols = {
        f"cell_{axis}": floor(col(axis) / cell_metres).cast("int") for axis in "xy"
    }
    location_cells = points.filter("x IS NOT NULL").withColumns(cell_cols)
    weekly_totals = (
        load_table(spark, sf_dir, "location_totals")
        .groupBy("loc_id", day_bucket(7, TIME).alias("bucket"))
        .agg(
            F.max("confirmed_total").alias("confirmed"),
            F.max("deaths_total").alias("deaths"),
        )
    )
    return (
        join_dimension(weekly_totals, location_cells, "loc_id", list(cell_cols))
        .groupBy(*cell_cols, "bucket")
        .agg(
            count("*").alias("location_count"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("deaths").alias("deaths"),
        )
    )


def nearest_locations(
    spark: SparkSession,
    sf_dir: str,
    neighbours: int = 3,
    max_metres: float = NEARBY_METRES,
) -> DataFrame:
    """Find each location's nearest neighbours within ``max_metres`` for peer comparison."""
    locations = load_table(spark, sf_dir, "locations").filter(has_known_location())
    return nearest_neighbours(locations, "loc_id", neighbours, max_metres)


def outbreak_clusters(
    spark: SparkSession,
    sf_dir: str,
    min_peak: int = 100,
    max_metres: float = NEARBY_METRES,
) -> DataFrame:
    """Cluster affected locations by distance and add each cluster's size and confirmed total."""
    totals = load_table(spark, sf_dir, "location_totals")
    eligible_totals = totals.filter(col("confirmed_total") >= min_peak)
    peaks = eligible_totals.groupBy("loc_id").agg(
        F.max("confirmed_total").alias("peak")
    )
    locations = load_table(spark, sf_dir, "locations").filter(has_known_location())
    affected = materialize(join_dimension(peaks, locations, "loc_id", POINT))
    return with_group_aggregates(
        cluster_by_distance(affected, max_metres),
        ["cluster"],
        F.min("loc_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("peak").alias("cluster_confirmed"),
    ).select("loc_id", "cluster_id", "cluster_size", "cluster_confirmed")
