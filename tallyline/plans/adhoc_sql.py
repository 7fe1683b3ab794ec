"""DuckDB reference SQL for the ``adhoc`` queries."""

from tallyline.plans.common_sql import FACTS, PROJECTED_XY, bucket, to_utc_sql

STATE_WEEKS = f"""
    SELECT us_state, bucket, count(*) AS location_count, sum(confirmed)::BIGINT AS new_confirmed,
           sum(deaths)::BIGINT AS new_deaths, sum(peak)::BIGINT AS running_confirmed
    FROM (SELECT coalesce(us_state, '') AS us_state, loc_id, {bucket(7)} AS bucket,
                 sum(confirmed_daily) AS confirmed, sum(deaths_daily) AS deaths,
                 max(confirmed_total) AS peak
          FROM {FACTS} JOIN locations USING (loc_id) WHERE country_region = 'US' GROUP BY 1, 2, 3)
    GROUP BY 1, 2
"""

REPORT_BUCKETS = f"""
    SELECT DISTINCT report_id, {bucket(2, "moment")} AS bucket_2d,
           {bucket(3, "moment")} AS bucket_3d, {bucket(7, "moment")} AS bucket_7d,
           moment - INTERVAL 24 HOUR AS day_before, {PROJECTED_XY}
    FROM (SELECT *, {to_utc_sql("observation_date")} AS moment FROM daily_reports)
"""
