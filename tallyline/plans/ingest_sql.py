"""DuckDB reference SQL for the queries in ``ingest``."""

from tallyline.plans.common_sql import (
    NUMBERED_LINES,
    PARSED_LINES,
    PROJECTED_XY,
    blank,
    parse_coordinate_sql,
)

ACCEPTED_LINES = f"""(
    WITH parsed AS {PARSED_LINES}
    SELECT * FROM parsed
    WHERE fault IS NULL
      AND file_name NOT IN (SELECT file_name FROM parsed WHERE fault NOT IN ('ragged', 'empty'))
      AND file_name NOT IN (
          SELECT file_name FROM parsed WHERE fault IS NULL
          GROUP BY file_name, province_state, country_region, observation_date
          HAVING count(*) > 1))"""

RESUMED_WRITES = f"""
    SELECT province_state, country_region, observation_date, confirmed, deaths, recovered,
           file_name,
           if(min(file_date) OVER same_key <= DATE '2020-12-27', 'updated', 'inserted') AS action
    FROM {ACCEPTED_LINES}
    WINDOW same_key AS (PARTITION BY province_state, country_region, observation_date)
    QUALIFY file_date = max(file_date) OVER same_key AND file_date > DATE '2020-12-27'
"""

LATEST_LOCATIONS = f"""
    SELECT province_state, country_region, latitude, longitude, {PROJECTED_XY}
    FROM (SELECT *, {parse_coordinate_sql("f[7]", 90)} AS latitude, {parse_coordinate_sql("f[8]", 180)} AS longitude
          FROM {PARSED_LINES})
    WHERE file_date = (SELECT max(file_date) FROM {NUMBERED_LINES})
      AND fault IS DISTINCT FROM 'ragged' AND NOT {blank("country_region")}
      AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY province_state, country_region)
"""
