"""DuckDB reference SQL for the queries in ``staging``."""

from tallyline.plans.common_sql import (
    KEYED_REPORTS,
    SERIES,
    bucket,
    per_metric,
    to_utc_sql,
)

MERGED_SERIES = f"SELECT * FROM {SERIES}"

_CHANGE_AGGREGATES = per_metric("""
    arg_min_null(@, observation_date) AS @_yesterday, arg_max_null(@, observation_date) AS @_today,
    @_today::BIGINT - @_yesterday AS @_change""")
CHANGE_VIEW = f"""
    SELECT country_region, province_state, {bucket(2)} AS bucket, {_CHANGE_AGGREGATES}
    FROM {SERIES} GROUP BY 1, 2, 3
"""

VIOLATIONS = """
    WITH reports AS (
        SELECT report_id, file_date, coalesce(province_state, '') AS province_state,
               country_region, observation_date, count(*) AS copies
        FROM daily_reports GROUP BY ALL)
    SELECT report_id, 'country_null' AS rule, file_date, copies AS occurrences
    FROM reports WHERE country_region IS NULL
    UNION ALL
    SELECT report_id, 'time_null', file_date, copies FROM reports WHERE observation_date IS NULL
    UNION ALL
    SELECT report_id, 'redelivered', file_date, copies FROM reports WHERE copies > 1
    UNION ALL
    SELECT report_id, 'key_clash', file_date, count(*) OVER (
        PARTITION BY file_date, province_state, country_region, observation_date) AS sharing
    FROM reports WHERE country_region IS NOT NULL AND observation_date IS NOT NULL
    QUALIFY sharing > 1
"""

REVISION_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM {KEYED_REPORTS}
        QUALIFY [confirmed, deaths, recovered] IS DISTINCT FROM lag([confirmed, deaths, recovered])
            OVER (PARTITION BY province_state, country_region, observation_date
                  ORDER BY file_date, report_id))
    SELECT province_state, country_region, observation_date, confirmed, deaths, recovered,
           row_number() OVER same_key AS version, file_date AS valid_from,
           lead(file_date) OVER same_key AS valid_to
    FROM starts
    WINDOW same_key AS (PARTITION BY province_state, country_region, observation_date
                        ORDER BY file_date, report_id)
"""

STAGED_CHUNK_CHECKSUMS = f"""
    SELECT {bucket(7, "file_date")} AS chunk, count(*) AS row_count,
           count(DISTINCT report_id) AS report_count,
           count(*) FILTER (observation_date IS NULL) AS null_times,
           {to_utc_sql("min(observation_date)")} AS first_time,
           {to_utc_sql("max(observation_date)")} AS last_time,
           sum(confirmed)::BIGINT AS confirmed_checksum
    FROM daily_reports GROUP BY 1
"""
