"""DuckDB reference SQL for the queries in ``fits``."""

from tallyline.plans.common_sql import FACTS, bucket

GROWTH_RATES = f"""
    SELECT loc_id, bucket, day_count, if(abs(slope) < 1e-7, 0, slope) AS growth_rate,
           exp(intercept) AS start_level,
           if(growth_rate > 0, ln(2) / growth_rate, NULL) AS doubling_days
    FROM (SELECT loc_id, bucket, count(*)::INTEGER AS day_count,
                 regr_slope(ln(confirmed_total), observation_date - bucket) AS slope,
                 regr_intercept(ln(confirmed_total), observation_date - bucket) AS intercept
          FROM (SELECT *, {bucket(14)} AS bucket FROM location_totals WHERE confirmed_total > 0)
          GROUP BY 1, 2 HAVING count(*) >= 5)
"""

DEATH_LAGS = f"""
    WITH daily AS (
        SELECT country_region, observation_date AS day, sum(rise)::DOUBLE AS cases,
               sum(deaths_daily)::DOUBLE AS deaths
        FROM {FACTS} JOIN locations USING (loc_id) WHERE rise IS NOT NULL GROUP BY ALL),
    pairs AS (
        SELECT country_region, (d.day - c.day)::INTEGER AS lag_days, c.cases, d.deaths
        FROM daily c JOIN daily d USING (country_region) WHERE d.day - c.day BETWEEN 0 AND 21),
    fits AS (
        SELECT country_region, lag_days, sum(cases * deaths) / sum(cases * cases) AS fatality_ratio,
               count(*)::INTEGER AS pair_count
        FROM pairs GROUP BY ALL HAVING count(*) >= 14 AND bool_or(cases != 0))
    SELECT country_region, lag_days, fatality_ratio, pair_count
    FROM fits JOIN pairs USING (country_region, lag_days) GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY country_region
        ORDER BY avg((deaths - fatality_ratio * cases) ** 2), lag_days) = 1
"""
