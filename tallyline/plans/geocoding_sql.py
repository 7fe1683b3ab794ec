"""DuckDB reference SQL for the queries in ``geocoding``."""

from tallyline.plans.common_sql import SHEET_ROWS, parse_coordinate_sql


def json_string_sql(document: str, path: str) -> str:
    """Build SQL that extracts the JSON string at ``path``, or null if there is none."""
    return f"if(json_type({document}, '{path}') = 'VARCHAR', {document} ->> '{path}', NULL)"


def json_number_sql(document: str, path: str) -> str:
    """Build SQL that extracts the JSON number at ``path``, or null if there is none."""
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({document} ->> '{path}' AS DOUBLE), NULL)"


DOCUMENTS = (
    "(SELECT *, if(json_valid(body), body, NULL) AS document FROM geocode_responses)"
)

REQUEST_STATES = f"""
    WITH requests AS (
        SELECT latitude, longitude, count(*) AS sheet_rows FROM {SHEET_ROWS}
        WHERE {parse_coordinate_sql("latitude", 90)} IS NOT NULL
          AND {parse_coordinate_sql("longitude", 180)} IS NOT NULL
        GROUP BY ALL)
    SELECT 'reverse?layers=coarse&point.lat=' || latitude || '&point.lon=' || longitude AS request,
           sheet_rows, count(r.response_id) AS attempts,
           max(r.response_id) FILTER (status = 200) AS response_id,
           arg_max_null(r.body, r.response_id) FILTER (status = 200) AS body,
           CASE WHEN bool_or(status = 200) THEN 'hit' WHEN attempts > 0 THEN 'failed'
                ELSE 'miss' END AS state
    FROM requests LEFT JOIN geocode_responses r USING (latitude, longitude) GROUP BY 1, 2
"""

BODY_VALIDATION_RESULTS = f"""
    SELECT response_id, status,
           CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                WHEN document IS NULL THEN 'invalid_json'
                WHEN features = 0 THEN 'no_features' ELSE 'ok' END AS verdict,
           if(document IS NULL, NULL, features)::INTEGER AS feature_count
    FROM (SELECT *, coalesce(json_array_length(document, '$.features'), 0) AS features
          FROM {DOCUMENTS})
"""

_PROPERTY_NAMES = (
    "layer",
    "name",
    "continent",
    "country",
    "region",
    "county",
    "locality",
)
FLAT_FEATURES = f"""
    SELECT response_id, feature_no::INTEGER AS feature_no,
           {", ".join(f"{json_string_sql('feature', f'$.properties.{n}')} AS {n}" for n in _PROPERTY_NAMES)},
           {json_number_sql("feature", "$.properties.distance")} AS distance,
           {json_number_sql("feature", "$.geometry.coordinates[0]")} AS longitude,
           {json_number_sql("feature", "$.geometry.coordinates[1]")} AS latitude
    FROM (SELECT response_id, unnest(features) AS feature,
                 generate_subscripts(features, 1) AS feature_no
          FROM (SELECT *, json_extract(document, '$.features[*]') AS features FROM {DOCUMENTS}))
"""

SEARCH_HITS = f"""
    SELECT * FROM (
        SELECT response_id,
               response_id IN (SELECT response_id FROM ({FLAT_FEATURES})
                               WHERE country = 'US' AND layer = 'locality') AS contains_match,
               coalesce(json_exists(document, '$.geocoding.warnings'), false) AS has_warnings
        FROM {DOCUMENTS})
    WHERE contains_match OR has_warnings
"""
