"""DuckDB reference SQL for ``reports``; queries not listed here match their batch equivalents."""

from tallyline.plans.common_sql import (
    KEYED_REPORTS,
    PLACE_IDS,
    SERIES,
    bucket,
    per_metric,
)

WEEKLY_BUCKETS = f"""
    SELECT province_state, country_region, {bucket(7)} AS bucket, count(*) AS report_count,
           max(observation_date) AS last_time, {per_metric("max(@) AS @_max")}
    FROM {KEYED_REPORTS} GROUP BY 1, 2, 3
"""

LATEST_BY_PLACE = f"""
    SELECT s.* EXCLUDE (file_date, report_id), loc_id, continent
    FROM {SERIES} s LEFT JOIN {PLACE_IDS} USING (province_state, country_region)
    LEFT JOIN (SELECT loc_id, continent FROM locations) USING (loc_id)
    QUALIFY observation_date = max(observation_date) OVER (
        PARTITION BY province_state, country_region)
"""
