"""DuckDB reference SQL for the ``maps`` queries, using brute-force pairwise comparisons."""

from tallyline.plans.common_sql import (
    LATEST_TOTALS,
    HAS_VALID_LOCATION,
    COORDINATES_IN_RANGE,
    PROJECTED_XY,
    bucket,
)

_DISTANCE = """2 * 6370997 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * sin(radians(b.longitude - a.longitude) / 2) ** 2)))"""


def _point_areas_sql(table: str) -> str:
    return f"""(
        SELECT p.latitude, p.longitude, area_id, layer, area_name
        FROM (SELECT DISTINCT latitude, longitude FROM {table} WHERE {COORDINATES_IN_RANGE}) p
        JOIN gazetteer ON p.latitude BETWEEN south AND north
        WHERE isfinite(west) AND isfinite(east) AND isfinite(south) AND isfinite(north)
          AND if(west > east, p.longitude >= west OR p.longitude <= east,
                 p.longitude BETWEEN west AND east)
        QUALIFY row_number() OVER (
            PARTITION BY p.latitude, p.longitude
            ORDER BY (north - south) * (east - west + if(west > east, 360, 0)), area_id) = 1)"""


REPORT_AREAS = f"""
    SELECT DISTINCT report_id, area_id, layer, area_name
    FROM daily_reports LEFT JOIN {_point_areas_sql("daily_reports")} USING (latitude, longitude)
    WHERE {COORDINATES_IN_RANGE}
"""

AREA_TOTALS = f"""
    WITH RECURSIVE counted AS (
        SELECT loc_id, confirmed_total, area_id AS home, area_id
        FROM locations JOIN {LATEST_TOTALS} USING (loc_id)
        JOIN {_point_areas_sql("locations")} USING (latitude, longitude)
        UNION
        SELECT loc_id, confirmed_total, home, parent_id FROM counted JOIN gazetteer USING (area_id))
    SELECT area_id, layer, area_name, count(*) AS location_count,
           count(*) FILTER (home = area_id) AS direct_count,
           sum(confirmed_total)::BIGINT AS confirmed
    FROM counted JOIN gazetteer USING (area_id) GROUP BY ALL
"""

GRID_TOTALS = f"""
    SELECT floor(x / 100000)::INTEGER AS cell_x, floor(y / 100000)::INTEGER AS cell_y, bucket,
           count(*) AS location_count, sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths
    FROM (SELECT loc_id, {PROJECTED_XY} FROM locations WHERE {HAS_VALID_LOCATION})
    JOIN (SELECT loc_id, {bucket(7)} AS bucket, max(confirmed_total) AS confirmed,
                 max(deaths_total) AS deaths
          FROM location_totals GROUP BY ALL) USING (loc_id)
    WHERE x IS NOT NULL GROUP BY 1, 2, 3
"""

NEAREST_LOCATIONS = f"""
    WITH points AS (SELECT * FROM locations WHERE {HAS_VALID_LOCATION})
    SELECT a.loc_id,
           (row_number() OVER (PARTITION BY a.loc_id ORDER BY {_DISTANCE}, b.loc_id))::INTEGER
               AS neighbour_rank,
           b.loc_id AS neighbour_id, {_DISTANCE} AS distance_m
    FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
    WHERE a.loc_id != b.loc_id AND {_DISTANCE} <= 25000 QUALIFY neighbour_rank <= 3
"""

OUTBREAK_CLUSTERS = f"""
    WITH RECURSIVE affected AS (
        SELECT loc_id, latitude, longitude, max(confirmed_total) AS peak
        FROM locations JOIN location_totals USING (loc_id)
        WHERE {HAS_VALID_LOCATION} GROUP BY ALL HAVING peak >= 100),
    links AS MATERIALIZED (
        SELECT a.loc_id AS here, b.loc_id AS there
        FROM affected a JOIN affected b
          ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
        WHERE {_DISTANCE} <= 25000),
    reached AS (
        SELECT loc_id AS origin, loc_id AS here FROM affected
        UNION
        SELECT origin, there FROM reached JOIN links USING (here))
    SELECT origin AS loc_id, min(here) AS cluster_id, count(*) AS cluster_size,
           sum(peak)::BIGINT AS cluster_confirmed
    FROM reached JOIN affected ON affected.loc_id = here GROUP BY 1
"""
