"""DuckDB reference SQL for the ``audit`` queries."""

from tallyline.plans.common_sql import (
    NUMBERED_LINES,
    PARSED_LINES,
    REPORT_DATE,
    REPORT_HEADERS,
    to_utc_sql,
)

FILE_AUDIT = f"""
    WITH parsed AS {PARSED_LINES},
    repeats AS (
        SELECT file_name FROM parsed WHERE fault IS NULL
        GROUP BY file_name, province_state, country_region, observation_date HAVING count(*) > 1),
    layouts AS (
        SELECT file_name, header_fields, header != lag(header) OVER (ORDER BY file_date) AS changed
        FROM {REPORT_HEADERS} SEMI JOIN report_files USING (file_name)),
    counted AS (
        SELECT file_name, count(line) AS data_lines,
               count(line) FILTER (fault = 'ragged') AS ragged_lines,
               count(line) FILTER (fault = 'empty') AS empty_lines,
               count(line) FILTER (fault NOT IN ('ragged', 'empty')) AS invalid_lines,
               count(line) FILTER (fault IS NULL) AS good_lines,
               (SELECT count(*) FROM repeats r WHERE r.file_name = l.file_name) AS repeated_keys
        FROM report_files l LEFT JOIN parsed USING (file_name)
        WHERE {REPORT_DATE} IS NOT NULL GROUP BY file_name)
    SELECT file_name, header_fields, counted.* EXCLUDE (file_name),
           invalid_lines + repeated_keys = 0 AS accepted, coalesce(changed, false) AS layout_changed
    FROM counted LEFT JOIN layouts USING (file_name)
"""

INVALID_LINES = f"""
    SELECT file_name, line_no, coalesce(fault, 'repeated_key') AS reason, line
    FROM {PARSED_LINES}
    QUALIFY fault != 'empty' OR fault IS NULL AND line_no > min(line_no) OVER (
        PARTITION BY file_name, fault, province_state, country_region, observation_date)
"""

MODIFIED_LINES = f"""
    SELECT file_name, line_no, line, {to_utc_sql("modified_at")} AS modified_at,
           file_date <= DATE '2021-01-18' AS behind_marker
    FROM {NUMBERED_LINES} JOIN report_files USING (file_name)
    WHERE file_date IS NOT NULL AND line_no > 1 AND {to_utc_sql("modified_at")} >= TIMESTAMP '2021-01-20'
"""

CLEANED_LINES = f"""
    SELECT file_name, line_pos, f[1] AS province_state, f[2] AS country_region,
           f[3] AS observation_date, f[4] AS confirmed, f[5] AS deaths, f[6] AS recovered
    FROM {PARSED_LINES} WHERE coalesce(fault NOT IN ('ragged', 'empty'), true)
"""

LEADING_LINES = f"""
    SELECT file_name, (line_no - 1)::INTEGER AS row_no, line
    FROM {NUMBERED_LINES} WHERE line_no BETWEEN 2 AND 11
"""
