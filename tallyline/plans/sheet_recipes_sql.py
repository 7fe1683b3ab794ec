"""DuckDB reference SQL for the query in ``sheet_recipes``."""

from tallyline.plans.common_sql import SHEET_CELLS, SHEET_IDS, SHEET_ROWS
from tallyline.plans.rebuild_sql import LATEST_RESPONSES, first_feature_property_sql

STAGED_COUNTS = f"""
    WITH lookup AS (
        SELECT row_number() OVER (ORDER BY row_pos) AS loc_id,
               {first_feature_property_sql("continent")} AS continent,
               if(country_region = 'US', {first_feature_property_sql("region")}, NULL) AS us_state,
               if(country_region = 'US', {first_feature_property_sql("county")}, NULL) AS us_county,
               if(country_region = 'US', {first_feature_property_sql("locality")}, NULL) AS us_locality
        FROM wide_confirmed LEFT JOIN {LATEST_RESPONSES} USING (latitude, longitude)),
    first_rows AS (
        SELECT metric, loc_id, min(row_pos) AS row_pos
        FROM {SHEET_ROWS} JOIN {SHEET_IDS} USING (province_state, country_region) GROUP BY ALL)
    SELECT metric, loc_id, observation_date, observation_count, lookup.* EXCLUDE (loc_id)
    FROM first_rows JOIN {SHEET_CELLS} USING (metric, row_pos) JOIN lookup USING (loc_id)
    WHERE observation_count IS NOT NULL
"""
