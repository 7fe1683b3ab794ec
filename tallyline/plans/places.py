"""Place-level queries over the staged reports: reporting coverage, aliases and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    min_by,
    struct,
    when,
)

from tallyline.functions.geo import has_known_location
from tallyline.functions.text import build_lookup_key
from tallyline.functions.times import utc_date
from tallyline.functions.values import difference
from tallyline.model import METRICS, PLACE, POINT, REPORT_VERSION, SERIES_KEY, TIME
from tallyline.operators.buckets import get_first_last_values
from tallyline.operators.columns import force_not_null
from tallyline.operators.graph import connected_components
from tallyline.operators.ordering import assign_ids
from tallyline.operators.profile import approx_rolling_distinct
from tallyline.operators.series import (
    ONE_DAY,
    daily_window,
    derive_deltas,
    forward_fill_gaps,
    with_previous_values,
)
from tallyline.operators.skew import join_lookup, with_group_aggregates
from tallyline.operators.versions import get_latest_versions
from tallyline.plans.staging import load_reports
from tallyline.session import materialize
from tallyline.sources.tables import load_table


def deduplicate_locations(locations: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per place, with its lowest ``loc_id`` and that location's ``attributes``."""
    attribute_aggs = [min_by(name, "loc_id").alias(name) for name in attributes]
    cleaned = force_not_null(locations, ["province_state"])
    return cleaned.groupBy(*PLACE).agg(F.min("loc_id").alias("loc_id"), *attribute_aggs)


def extend_ids(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up each reported place's ID, assigning new places the next IDs in first-seen order."""
    places = (
        _clean_place_keys(reports)
        .groupBy(*PLACE)
        .agg(F.min("report_id").alias("first_report"))
    )
    joined = materialize(
        places.join(deduplicate_locations(locations), list(PLACE), "left")
    )
    max_id = locations.agg(F.max("loc_id")).first()[0] or 0
    new_places = assign_ids(
        joined.filter("loc_id IS NULL"), ["first_report"], "loc_id", max_id + 1
    )
    all_places = joined.filter("loc_id IS NOT NULL").unionByName(new_places)
    return all_places.select(*PLACE, "loc_id", (col("loc_id") > max_id).alias("is_new"))


def find_place_aliases(reports: DataFrame) -> DataFrame:
    """Group each country's places into connected components linked by shared coordinates.

    Places at the same point link to a single hub instead of pairwise, so there is at most one edge
    per place-point pair. A component's canonical name is the province of its earliest report.
    """
    coordinates = [when(has_known_location(), col(name)).alias(name) for name in POINT]
    earliest = F.min(struct(*REPORT_VERSION)).alias("earliest")
    place_points = (
        _clean_place_keys(reports).groupBy(*PLACE, *coordinates).agg(earliest)
    )
    place_points = materialize(place_points.withColumn("node", build_lookup_key(PLACE)))

    join_keys = ["country_region", *POINT]
    valid_points = place_points.dropna()
    hubs = valid_points.groupBy(*join_keys).agg(
        F.min("node").alias("hub"), count("*").alias("places")
    )
    edges = join_lookup(valid_points, hubs.filter("places > 1"), join_keys).select(
        "node", "hub"
    )

    places = place_points.groupBy(*PLACE, "node").agg(
        F.min("earliest").alias("earliest")
    )
    place_components = places.join(connected_components(edges), "node", "left")
    return with_group_aggregates(
        place_components.withColumn("component", coalesce("component", "node")),
        ["component"],
        min_by("province_state", "earliest").alias("canonical_province"),
        count("*").alias("group_size"),
    ).select(*PLACE, "canonical_province", "group_size")


def get_latest_daily_reports(reports: DataFrame) -> DataFrame:
    """Return the latest ``confirmed`` count per place and UTC ``day``, by time and then version."""
    order_by = [TIME, *REPORT_VERSION]
    dated_reports = reports.select(
        *PLACE, utc_date(TIME).alias("day"), *order_by, "confirmed"
    )
    return get_latest_versions(dated_reports, [*PLACE, "day"], order_by).drop(*order_by)


def compute_country_totals(series: DataFrame) -> DataFrame:
    """Sum the places' last known confirmed counts per country and calendar day.

    This avoids forward-filling each place. A place contributes deltas on the days it reports,
    and the country's total is the running sum of those deltas.
    """
    latest_reports = get_latest_daily_reports(series.filter("confirmed IS NOT NULL"))
    deltas = derive_deltas(
        latest_reports, PLACE, "day", {"confirmed": "change"}, on_gap="previous"
    )
    country_deltas = (
        deltas.withColumn(
            "is_first", lag("day").over(daily_window(PLACE, "day")).isNull()
        )
        .groupBy("country_region", "day")
        .agg(
            F.sum("change").alias("change"),
            count_if("is_first").alias("newcomers"),
            count("*").alias("reporting"),
        )
    )
    window = daily_window(["country_region"], "day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = country_deltas.withColumns(
        {
            "confirmed": F.sum("change").over(window),
            "place_count": F.sum("newcomers").over(window),
        }
    )
    fresh_count = when(col("day") == col("source_date"), col("reporting")).otherwise(0)
    return forward_fill_gaps(running_totals, ["country_region"], "day").select(
        "country_region",
        col("day").alias("as_of_date"),
        "confirmed",
        "place_count",
        fresh_count.alias("fresh_count"),
    )


def reconcile_totals(
    reports: DataFrame, locations: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the location-days where the day's latest report and the collated total disagree."""
    reported = get_latest_daily_reports(reports).join(
        deduplicate_locations(locations), list(PLACE)
    )
    joined = reported.selectExpr(
        "loc_id", "day", "confirmed AS reported", "true AS has_report"
    ).join(
        totals.selectExpr("loc_id", f"{TIME} AS day", "confirmed_total AS collated"),
        ["loc_id", "day"],
        "full",
    )
    status = (
        when(col("collated").isNull(), "only_reports")
        .when(col("has_report").isNull(), "only_totals")
        .when(~col("reported").eqNullSafe(col("collated")), "differs")
    )
    return (
        joined.withColumn("status", status)
        .filter("status IS NOT NULL")
        .select(
            "loc_id",
            col("day").alias("observation_day"),
            "reported",
            "collated",
            "status",
        )
    )


def first_last_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each place's first and last counts, and the number of days since it last reported."""
    reports = load_reports(spark, sf_dir)
    first_last = get_first_last_values(
        _deduplicate_reports(reports, METRICS), PLACE, TIME, METRICS
    )
    latest_day = reports.select(utc_date(F.max(TIME))).scalar()
    return first_last.withColumnRenamed("row_count", "observations").withColumn(
        "silent_days", datediff(latest_day, utc_date("last_time"))
    )


def country_totals_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled daily totals per country from places that report at irregular intervals."""
    return compute_country_totals(
        _deduplicate_reports(load_reports(spark, sf_dir), ["confirmed"])
    )


def reconcile_reports_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mismatches in confirmed cases between the daily reports and the collated totals."""
    locations = load_table(spark, sf_dir, "locations")
    totals = load_table(spark, sf_dir, "location_totals")
    return reconcile_totals(load_reports(spark, sf_dir), locations, totals)


def same_time_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each observation's new cases if its place was observed exactly 24 hours earlier."""
    series = _deduplicate_reports(load_reports(spark, sf_dir), ["confirmed"]).drop(
        *REPORT_VERSION
    )
    lagged = with_previous_values(
        series, PLACE, TIME, {"confirmed": "confirmed_day_before"}, ONE_DAY
    )
    return lagged.withColumn(
        "increase", difference("confirmed", "confirmed_day_before")
    )


def extend_location_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign IDs to reported places missing from the location table, preserving existing IDs."""
    reports = load_table(spark, sf_dir, "daily_reports")
    return extend_ids(reports, load_table(spark, sf_dir, "locations"))


def merge_place_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each place to its original name so that a rename does not split its time series."""
    return find_place_aliases(load_table(spark, sf_dir, "daily_reports"))


def approx_reporting_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct reporting places per country."""
    reports = _clean_place_keys(load_table(spark, sf_dir, "daily_reports"))
    periods = {"places_day": 1, "places_7d": 7, "places_ever": None}
    return approx_rolling_distinct(
        reports, ["country_region"], "file_date", "province_state", periods
    )


def _clean_place_keys(reports: DataFrame) -> DataFrame:
    return force_not_null(
        reports.filter("country_region IS NOT NULL"), ["province_state"]
    )


def _deduplicate_reports(reports: DataFrame, metrics: Sequence[str]) -> DataFrame:
    projected = reports.select(*SERIES_KEY, *REPORT_VERSION, *metrics)
    return get_latest_versions(projected, SERIES_KEY, REPORT_VERSION)
