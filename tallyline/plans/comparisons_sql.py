"""DuckDB reference SQL for the ``comparisons`` queries."""

from tallyline.plans.common_sql import FACTS, LATEST_TOTALS, bucket, per_metric

_FACETS = ("continent", "country_region", "us_state", "us_county", "us_locality")

RANKED_LOCATIONS = f"""
    SELECT *, (rank() OVER (peers ORDER BY new_cases DESC))::INTEGER AS case_rank,
           new_cases / nullif(sum(new_cases) OVER peers, 0) AS share
    FROM (SELECT country_region, {bucket(7)} AS bucket, loc_id,
                 sum(confirmed_daily)::BIGINT AS new_cases
          FROM {FACTS} JOIN locations USING (loc_id) GROUP BY ALL)
    WINDOW peers AS (PARTITION BY country_region, bucket) QUALIFY case_rank <= 5
"""


def _facet_level_sql(depth: int) -> str:
    group_columns = [f"coalesce({name}, '') AS {name}" for name in _FACETS[:depth]]
    rolled_up_columns = [f"NULL::VARCHAR AS {name}" for name in _FACETS[depth:]]
    return f"""
        SELECT {depth} AS depth, {", ".join(group_columns + rolled_up_columns)}, count(*) AS location_count,
               {per_metric("sum(@_total)::BIGINT AS @")}
        FROM {LATEST_TOTALS} JOIN locations USING (loc_id) GROUP BY 1, 2, 3, 4, 5, 6"""


FACET_TOTALS = " UNION ALL ".join(map(_facet_level_sql, range(len(_FACETS) + 1)))

CONTINENT_SERIES = f"""
    SELECT coalesce(continent, '') AS continent, observation_date, count(*) AS location_count,
           count(*) - count(rise) AS restarted_count, {per_metric("sum(@_daily)::BIGINT AS new_@")}
    FROM {FACTS} LEFT JOIN locations USING (loc_id) GROUP BY 1, 2
"""

ALIGNED_TOTALS = """
    SELECT loc_id, (observation_date - day_zero)::INTEGER AS day_no, observation_date,
           confirmed_total, count(*) OVER peers AS peer_count,
           median(confirmed_total) OVER peers AS peer_median
    FROM location_totals
    JOIN (SELECT loc_id, min(observation_date) AS day_zero FROM location_totals
          WHERE confirmed_total >= 100 GROUP BY 1) USING (loc_id)
    WHERE observation_date >= day_zero WINDOW peers AS (PARTITION BY observation_date - day_zero)
"""
