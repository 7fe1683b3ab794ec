"""DuckDB reference SQL for the ``places`` queries."""

from tallyline.plans.common_sql import (
    KEYED_REPORTS,
    HAS_VALID_LOCATION,
    PLACE_IDS,
    SERIES,
    per_metric,
)

_REPORTS_WITH_PLACE = """(
    SELECT * REPLACE (coalesce(province_state, '') AS province_state)
    FROM daily_reports WHERE country_region IS NOT NULL)"""

_FIRST_LAST_AGGREGATES = per_metric(
    "arg_min_null(@, observation_date) AS @_first, arg_max_null(@, observation_date) AS @_last"
)
FIRST_AND_LAST = f"""
    WITH series AS {SERIES}
    SELECT *, ((SELECT max(observation_date) FROM series)::DATE - last_time::DATE)::INTEGER
              AS silent_days
    FROM (SELECT province_state, country_region, count(*) AS observations,
                 min(observation_date) AS first_time, max(observation_date) AS last_time, {_FIRST_LAST_AGGREGATES}
          FROM series GROUP BY 1, 2)
"""

COUNTRY_TOTALS = f"""
    WITH series AS (SELECT * FROM {SERIES} WHERE confirmed IS NOT NULL),
    days AS (
        SELECT country_region, unnest(generate_series(
            min(observation_date)::DATE, max(observation_date)::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM series GROUP BY 1),
    contributions AS (
        SELECT country_region, day, province_state, arg_max(confirmed, observation_date) AS known,
               max(observation_date)::DATE AS observed
        FROM days JOIN series USING (country_region)
        WHERE observation_date::DATE <= day GROUP BY 1, 2, 3)
    SELECT country_region, day AS as_of_date, sum(known)::BIGINT AS confirmed,
           count(*) AS place_count, count(*) FILTER (observed = day) AS fresh_count
    FROM contributions GROUP BY 1, 2
"""

RECONCILIATION_MISMATCHES = f"""
    WITH closing AS (
        SELECT loc_id, observation_date::DATE AS day, confirmed, report_id
        FROM {KEYED_REPORTS} JOIN {PLACE_IDS} USING (province_state, country_region)
        QUALIFY row_number() OVER (
            PARTITION BY loc_id, day
            ORDER BY observation_date DESC, file_date DESC, report_id DESC) = 1)
    SELECT loc_id, day AS observation_day, confirmed AS reported, confirmed_total AS collated,
           CASE WHEN confirmed_total IS NULL THEN 'only_reports'
                WHEN report_id IS NULL THEN 'only_totals' ELSE 'differs' END AS status
    FROM closing FULL JOIN (SELECT *, observation_date AS day FROM location_totals)
    USING (loc_id, day)
    WHERE NOT coalesce(confirmed = confirmed_total, false)
"""

SAME_TIME_INCREMENTS = f"""
    SELECT province_state, country_region, observation_date, confirmed,
           max(confirmed) OVER day_before AS confirmed_day_before,
           confirmed::BIGINT - confirmed_day_before AS increase
    FROM {SERIES}
    WINDOW day_before AS (PARTITION BY province_state, country_region ORDER BY observation_date
                          RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING)
"""

EXTENDED_IDS = f"""
    SELECT province_state, country_region,
           coalesce(known.loc_id, (SELECT coalesce(max(loc_id), 0) FROM locations)
               + row_number() OVER (PARTITION BY known.loc_id ORDER BY first_report)) AS loc_id,
           known.loc_id IS NULL AS is_new
    FROM (SELECT province_state, country_region, min(report_id) AS first_report
          FROM {_REPORTS_WITH_PLACE} GROUP BY ALL)
    LEFT JOIN {PLACE_IDS} known USING (province_state, country_region)
"""

PLACE_ALIASES = f"""
    WITH RECURSIVE places AS (
        SELECT province_state, country_region, min((file_date, report_id)) AS earliest
        FROM {_REPORTS_WITH_PLACE} GROUP BY ALL),
    points AS (
        SELECT DISTINCT province_state, country_region, latitude, longitude
        FROM {_REPORTS_WITH_PLACE} WHERE {HAS_VALID_LOCATION}),
    links AS (
        SELECT DISTINCT country_region, a.province_state AS here, b.province_state AS there
        FROM points a JOIN points b USING (country_region, latitude, longitude)),
    reached AS (
        SELECT country_region, province_state AS origin, province_state AS here FROM places
        UNION
        SELECT country_region, origin, there FROM reached JOIN links USING (country_region, here))
    SELECT origin AS province_state, country_region, arg_min(here, earliest) AS canonical_province,
           count(*) AS group_size
    FROM reached JOIN places USING (country_region) WHERE here = places.province_state
    GROUP BY 1, 2
"""
