"""DuckDB reference SQL for the ``revisions`` queries."""

from tallyline.plans.common_sql import (
    FACTS,
    REVISED_FACTS,
    LATEST_REVISIONS,
    facts_sql,
    per_metric,
    rollup_sql,
)

APPENDED_FACTS = f"""
    SELECT *, {per_metric("0::BIGINT AS @_daily")}, false AS appended FROM location_totals
    UNION ALL
    SELECT *, 0, 0, 0, true
    FROM {LATEST_REVISIONS} ANTI JOIN location_totals USING (loc_id, observation_date)
"""

CHANGED_FACTS = f"""
    SELECT * FROM (
        SELECT n.* EXCLUDE (rise),
               CASE WHEN o.loc_id IS NULL THEN 'inserted'
                    WHEN {per_metric("n.@_total != o.@_total", " OR ")} THEN 'revised'
                    WHEN {per_metric("n.@_daily != o.@_daily", " OR ")} THEN 'knock_on'
               END AS change
        FROM {REVISED_FACTS} n LEFT JOIN {FACTS} o
          ON o.loc_id = n.loc_id AND o.observation_date = n.observation_date)
    WHERE change IS NOT NULL
"""

REFRESHED_ROLLUP = f"""
    SELECT n.*, CASE WHEN o.loc_id IS NULL THEN 'new' WHEN n != o THEN 'changed'
                     ELSE 'same' END AS state
    FROM {rollup_sql(REVISED_FACTS, "confirmed", 7)} n
    LEFT JOIN {rollup_sql(FACTS, "confirmed", 7)} o ON o.loc_id = n.loc_id AND o.bucket = n.bucket
"""

FACTS_AFTER_EXPIRY = f"""
    WITH accepted AS (FROM {LATEST_REVISIONS} WHERE observation_date >= DATE '2020-03-02'),
    totals AS (
        FROM accepted
        UNION ALL
        FROM location_totals ANTI JOIN accepted USING (loc_id, observation_date))
    SELECT * EXCLUDE (rise) FROM {facts_sql("totals")} WHERE observation_date >= DATE '2020-03-02'
"""
