"""DuckDB SQL equivalents of the queries in ``trends``."""

from tallyline.plans.common_sql import FACTS, per_metric

_SERIES_WINDOW = "PARTITION BY loc_id ORDER BY observation_date"

INCREMENTS_ACROSS_GAPS = f"""
    SELECT loc_id, observation_date,
           (observation_date - lag(observation_date) OVER days)::INTEGER AS days_since,
           {per_metric("@_total::BIGINT - lag(@_total, 1, 0) OVER days AS @_increment")}
    FROM location_totals WINDOW days AS ({_SERIES_WINDOW})
"""

WEEK_OVER_WEEK = """
    SELECT t.loc_id, t.observation_date, t.confirmed_total, w.confirmed_total AS total_week_ago,
           t.confirmed_total::BIGINT - w.confirmed_total AS new_this_week,
           w.confirmed_total::BIGINT - f.confirmed_total AS new_last_week,
           if(new_last_week > 0, new_this_week / new_last_week, NULL) AS week_ratio
    FROM location_totals t
    LEFT JOIN location_totals w ON w.loc_id = t.loc_id
                               AND w.observation_date = t.observation_date - 7
    LEFT JOIN location_totals f ON f.loc_id = t.loc_id
                               AND f.observation_date = t.observation_date - 14
"""

SERIES_GAPS = f"""
    SELECT loc_id, observation_date + 1 AS gap_start,
           lead(observation_date) OVER days - 1 AS gap_end,
           (gap_end - gap_start + 1)::INTEGER AS missing_days, confirmed_total AS total_before,
           lead(confirmed_total) OVER days AS total_after
    FROM location_totals WINDOW days AS ({_SERIES_WINDOW}) QUALIFY missing_days > 0
"""

FILLED_SERIES = f"""
    WITH days AS (
        SELECT loc_id, unnest(generate_series(
            min(observation_date), max(observation_date), INTERVAL 1 DAY))::DATE AS day
        FROM location_totals GROUP BY 1)
    SELECT d.loc_id, day AS observation_date, t.observation_date AS source_date,
           {per_metric("@_total")}, t.observation_date < day AS is_filled
    FROM days d ASOF JOIN location_totals t ON t.loc_id = d.loc_id AND day >= t.observation_date
"""

REPAIRED_TOTALS = f"""
    SELECT t.loc_id, t.observation_date, {per_metric("min(later.@_total) AS @_repaired")},
           {per_metric("bool_or(later.@_total < t.@_total)", " OR ")} AS is_changed
    FROM location_totals t JOIN location_totals later
      ON later.loc_id = t.loc_id AND later.observation_date >= t.observation_date
    GROUP BY 1, 2
"""

MOVING_AVERAGE = f"""
    SELECT loc_id, observation_date, rise, (count(rise) OVER days)::INTEGER AS days_used,
           avg(rise) OVER days AS average_7d
    FROM {FACTS} WINDOW days AS ({_SERIES_WINDOW} RANGE INTERVAL 6 DAY PRECEDING)
"""

COUNT_SPIKES = f"""
    SELECT loc_id, observation_date, rise,
           if(count(rise) OVER days >= 7, median(rise) OVER days, NULL) AS baseline,
           if(rise < 0, 'correction', 'spike') AS kind
    FROM {FACTS}
    WINDOW days AS ({_SERIES_WINDOW} RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY rise < 0 OR rise >= 50 AND rise > 5 * baseline
"""

RANGE_TOTALS = f"""
    SELECT loc_id, count(*) AS day_count, {per_metric("sum(@_daily)::BIGINT AS new_@")}
    FROM {FACTS}
    WHERE observation_date >= DATE '2020-02-20' AND observation_date < DATE '2020-04-03'
    GROUP BY 1
"""

METRIC_RATES = f"""
    SELECT loc_id, observation_date, rise / nullif(confirmed_total - rise, 0) AS growth_rate,
           deaths_total / nullif(confirmed_total, 0) AS death_rate,
           recovered_total / nullif(confirmed_total, 0) AS recovery_rate
    FROM {FACTS}
"""
