"""DuckDB reference SQL for the queries in ``totals``."""

from tallyline.plans.common_sql import (
    REVISED_FACTS,
    all_rollups_sql,
    bucket,
    per_metric,
)

REVISED_DAILY_COUNTS = f"SELECT * EXCLUDE (rise) FROM {REVISED_FACTS}"

REVISED_ROLLUPS = f"WITH facts AS {REVISED_FACTS} {all_rollups_sql('facts')}"

WEEKLY_PEAKS = f"""
    SELECT loc_id, {bucket(7)} AS bucket, count(*) AS day_count,
           {per_metric("max(@_total) AS @_peak")}
    FROM location_totals GROUP BY 1, 2
"""
