"""Ad hoc Spark SQL access to the tables, rollups and helper functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.sql import register_functions, register_views
from tallyline.operators.filters import filter_equal
from tallyline.plans.facts import with_daily_deltas
from tallyline.plans.rollups import build_named_rollups
from tallyline.sources.tables import load_table

STATE_WEEKS_QUERY = """
    SELECT coalesce(us_state, '') AS us_state,
           bucket,
           count(*) AS location_count,
           sum(confirmed_sum) AS new_confirmed,
           sum(deaths_sum) AS new_deaths,
           sum(confirmed_running_total) AS running_confirmed
    FROM rollup_weekly JOIN locations USING (loc_id)
    WHERE country_region = 'US'
    GROUP BY 1, 2
"""

REPORT_BUCKETS_QUERY = """
    WITH projected AS (
        SELECT report_id, observation_date, project_point(longitude, latitude) AS point
        FROM (SELECT DISTINCT report_id, observation_date, latitude, longitude FROM {reports}))
    SELECT report_id,
           time_bucket(INTERVAL 2 DAYS, observation_date) AS bucket_2d,
           time_bucket(INTERVAL 3 DAYS, observation_date) AS bucket_3d,
           time_bucket(INTERVAL 7 DAYS, observation_date) AS bucket_7d,
           shift_time(observation_date, INTERVAL -24 HOURS) AS day_before,
           point.x,
           point.y
    FROM projected
"""


def run_adhoc_query(
    spark: SparkSession, sf_dir: str, query: str, country: str | None = None
) -> DataFrame:
    """Run a SQL query over ``locations``, ``facts`` and the rollups from ``build_named_rollups``.

    Spark cannot push a join below the window that computes the deltas. For a single-country query,
    also pass ``country`` to pre-filter the views, so that only that country's rows are shuffled.
    """
    totals = load_table(spark, sf_dir, "location_totals")
    locations = load_table(spark, sf_dir, "locations")
    if country is not None:
        locations = filter_equal(locations, {"country_region": country})
        totals = totals.join(locations, "loc_id", "left_semi")
    facts = with_daily_deltas(totals)
    register_views(
        {"locations": locations, "facts": facts, **build_named_rollups(facts)}
    )
    register_functions(spark)
    return spark.sql(query)


def sql_state_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the rollup views for weekly cases and deaths per US state."""
    return run_adhoc_query(spark, sf_dir, STATE_WEEKS_QUERY, country="US")


def sql_helper_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each report's time buckets and projected point using the registered SQL functions."""
    reports = load_table(spark, sf_dir, "daily_reports")
    register_functions(spark)
    return spark.sql(REPORT_BUCKETS_QUERY, reports=reports)
