"""DuckDB reference SQL for the ``facts`` queries."""

from tallyline.plans.common_sql import FACTS, bucket, per_metric

DAILY_COUNTS = f"SELECT * EXCLUDE (rise) FROM {FACTS}"

CHUNK_CHECKSUMS = f"""
    SELECT {bucket(7)} AS chunk, count(*) AS row_count, count(DISTINCT loc_id) AS location_count,
           min(observation_date) AS first_date, max(observation_date) AS last_date,
           {per_metric("sum(@_total)::BIGINT AS @_checksum")}
    FROM location_totals GROUP BY 1
"""

PUBLISHED_FACTS = f"""
    SELECT facts.*, province_state, country_region
    FROM ({DAILY_COUNTS}) facts LEFT JOIN locations USING (loc_id)
"""
