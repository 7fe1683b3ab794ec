"""DuckDB reference SQL for the queries in ``transform``."""

from tallyline.plans.common_sql import SHEET_CELLS, SHEET_IDS, SHEET_ROWS, blank

RESHAPED_SHEET = f"""
    SELECT loc_id, row_pos, observation_date, observation_count
    FROM {SHEET_ROWS} LEFT JOIN {SHEET_IDS} USING (province_state, country_region)
    JOIN {SHEET_CELLS} USING (metric, row_pos)
    WHERE metric = 'deaths' AND NOT {blank("cell")}
"""
