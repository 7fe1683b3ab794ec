"""DuckDB reference SQL for the ``rebuild`` queries."""

from tallyline.plans.common_sql import (
    PROJECTED_XY,
    SHEET_TOTALS,
    all_rollups_sql,
    blank,
    parse_coordinate_sql,
    facts_sql,
)
from tallyline.plans.geocoding_sql import DOCUMENTS, json_string_sql


def first_feature_property_sql(name: str) -> str:
    """Build SQL to extract a non-empty string property from the first feature of ``document``."""
    return (
        f"nullif({json_string_sql('document', f'$.features[0].properties.{name}')}, '')"
    )


LATEST_RESPONSES = f"""(
    SELECT latitude, longitude, arg_max_null(document, response_id) AS document
    FROM {DOCUMENTS} WHERE status = 200 GROUP BY ALL)"""

LOCATION_LOOKUP = f"""
    WITH numbered AS (
        SELECT row_number() OVER (ORDER BY row_pos) AS loc_id, province_state, country_region,
               {parse_coordinate_sql("w.latitude", 90)} AS latitude,
               {parse_coordinate_sql("w.longitude", 180)} AS longitude, document
        FROM wide_confirmed w LEFT JOIN {LATEST_RESPONSES} USING (latitude, longitude))
    SELECT loc_id, nullif(province_state, '') AS province_state, country_region,
           latitude, longitude,
           if(country_region = 'US', {first_feature_property_sql("locality")}, NULL) AS us_locality,
           if(country_region = 'US', {first_feature_property_sql("region")}, NULL) AS us_state,
           if(country_region = 'US', {first_feature_property_sql("county")}, NULL) AS us_county,
           {first_feature_property_sql("continent")} AS continent, {PROJECTED_XY}, document AS geocode_json
    FROM numbered
    WHERE NOT {blank("country_region")} AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

REBUILT_ROLLUPS = f"""
    WITH totals AS {SHEET_TOTALS}, facts AS {facts_sql("totals")}
    {all_rollups_sql("facts")}
"""
