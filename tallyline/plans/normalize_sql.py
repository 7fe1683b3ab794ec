"""DuckDB reference SQL for the ``normalize`` queries."""

from tallyline.plans.common_sql import (
    PLACE_DAYS,
    SHEET_CELLS,
    SHEET_IDS,
    SHEET_ROWS,
    blank,
)

NON_BLANK_CELLS = f"SELECT * FROM {SHEET_CELLS} WHERE NOT {blank('cell')}"

ROW_AUDIT = f"""
    WITH cells AS (
        SELECT metric, row_pos, count(observation_count)::INTEGER AS good_cells,
               (count(*) FILTER {blank("cell")})::INTEGER AS blank_cells,
               (count(*) - good_cells - blank_cells)::INTEGER AS bad_cells
        FROM {SHEET_CELLS} GROUP BY 1, 2)
    SELECT metric, row_pos, loc_id,
           CASE WHEN loc_id IS NULL THEN 'unknown'
                WHEN row_pos > min(row_pos) OVER same_place THEN 'repeated'
                ELSE 'ok' END AS status,
           good_cells, blank_cells, bad_cells
    FROM {SHEET_ROWS} LEFT JOIN {SHEET_IDS} USING (province_state, country_region)
    JOIN cells USING (metric, row_pos)
    WINDOW same_place AS (PARTITION BY metric, province_state, country_region)
"""

INCOMPLETE_PLACE_DAYS = (
    f"SELECT * EXCLUDE (metrics) FROM {PLACE_DAYS} WHERE metrics < 3"
)
