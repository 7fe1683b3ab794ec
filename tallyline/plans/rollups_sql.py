"""DuckDB reference SQL for the queries in ``rollups``."""

from tallyline.plans.common_sql import FACTS, all_rollups_sql, rollup_sql

WEEKLY_COUNTRY_REPORT = f"""
    SELECT weekly.*, province_state, country_region
    FROM {rollup_sql(FACTS, "confirmed", 7)} weekly JOIN locations USING (loc_id)
    WHERE country_region = 'US' ORDER BY loc_id, bucket
"""

_ROLLUPS = f"SELECT * EXCLUDE (width_days) FROM ({all_rollups_sql(FACTS)})"
THREE_DAY_ROLLUPS = f"{_ROLLUPS} WHERE width_days = 3"
WEEKLY_ROLLUPS = f"{_ROLLUPS} WHERE width_days = 7"

ROLLUP_AFTER_EXPIRY = f"""
    WITH remaining AS (SELECT * FROM {FACTS} WHERE observation_date >= DATE '2020-03-02')
    SELECT * FROM {rollup_sql("remaining", "confirmed", 3)}
"""
