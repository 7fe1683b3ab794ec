"""DuckDB reference SQL for the ``exports`` queries."""

from tallyline.plans.common_sql import LATEST_TOTALS, per_metric, to_utc_sql

_REPORTS = f"""(
    SELECT report_id, province_state, country_region, {to_utc_sql("observation_date")} AS observation_date,
           confirmed, deaths, recovered
    FROM daily_reports)"""

ANNOTATED_REPORTS = rf"""
    SELECT * FROM {_REPORTS} WHERE regexp_matches(province_state, ', [A-Z][A-Z]|\(From [A-Za-z]+\)')
"""

FACETED_REPORTS = f"""
    SELECT * FROM {_REPORTS}
    WHERE coalesce(country_region IN ('US', 'Brelvania', 'Korvath, South', 'Veloresse'), true)
      AND confirmed >= 100 AND confirmed < 50000
      AND observation_date >= DATE '2020-02-01' AND observation_date < DATE '2020-04-01'
      AND regexp_matches(province_state, '[aA][yY]')
"""


def _delimited_field_sql(text: str, separator: str = ",") -> str:
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return rf"""if(regexp_matches({text}, '^$|["\r\n{separator}]'), {quoted}, {text})"""


def _delimited_records_sql(file_format: str, separator: str) -> str:
    timestamp_sql = "strftime(observation_date, '%Y-%m-%dT%H:%M:%S.%f')"
    separator_sql = f", '{separator}', "
    location_fields = [
        _delimited_field_sql(name, separator)
        for name in ("province_state", "country_region")
    ]
    fields = ["report_id", *location_fields, timestamp_sql]
    return f"""
        SELECT DISTINCT '{file_format}' AS file_format, report_id,
               concat({separator_sql.join([*fields, per_metric("@", separator_sql)])}) AS record
        FROM {_REPORTS}"""


DELIMITED_RECORDS = (
    _delimited_records_sql("csv", ",")
    + " UNION ALL "
    + _delimited_records_sql("tsv", "\t")
)

JSON_ROWS = """
    SELECT loc_id, concat(
        '{ "id" : ', loc_id,
        ', "province" : ', coalesce(to_json(province_state), 'null'),
        ', "country" : ', coalesce(to_json(country_region), 'null'),
        ', "continent" : ', coalesce(to_json(continent), 'null'), ' }') AS rendered
    FROM locations
"""

HTML_ROWS = f"""
    SELECT loc_id, '<tr>' || array_to_string(list_transform(
        [loc_id::VARCHAR, province_state, country_region, observation_date::VARCHAR,
         {per_metric("@_total::VARCHAR")}],
        lambda v: concat('<td>', v.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                                  .replace('"', '&quot;'), '</td>')), '') || '</tr>' AS html
    FROM locations LEFT JOIN {LATEST_TOTALS} USING (loc_id)
"""

DAILY_FILE_LINES = f"""
    SELECT 'totals_' || observation_date || '.txt' AS file_name,
           generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT observation_date,
                 ['BEGIN'] || list(concat_ws(';', loc_id, {per_metric("@_total")}) ORDER BY loc_id)
                           || ['END'] AS lines
          FROM location_totals GROUP BY 1)
"""

LOCATION_BATCHES = f"""
    SELECT printf('locations_%06d.csv', position // 1000 + 1) AS file_name,
           position % 1000 + 2 AS line_no,
           concat(loc_id, ',', {_delimited_field_sql("province_state")}, ',', {_delimited_field_sql("country_region")}) AS line
    FROM (SELECT *, row_number() OVER (ORDER BY loc_id) - 1 AS position FROM locations)
"""

SHEET_RECORDS = per_metric(
    """
    SELECT '@' AS metric, loc_id,
           loc_id || string_agg(concat(',', @_total), '' ORDER BY observation_date) AS record
    FROM (SELECT * FROM (SELECT DISTINCT loc_id FROM location_totals),
                        (SELECT DISTINCT observation_date FROM location_totals))
    LEFT JOIN location_totals USING (loc_id, observation_date) GROUP BY loc_id
    """,
    " UNION ALL ",
)
