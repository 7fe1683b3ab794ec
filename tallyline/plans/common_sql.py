"""Shared fragments of the DuckDB reference SQL that tests use to verify the Spark queries.

The statements are written for clarity, not speed, and share no code with the Spark implementation.
They read views named after the tables and return timezone-naive UTC timestamps.
"""

METRICS = ("confirmed", "deaths", "recovered")

_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'


def per_metric(template: str, separator: str = ", ") -> str:
    """Render the template once per metric, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", metric) for metric in METRICS)


def blank(text: str) -> str:
    """Build a SQL predicate that checks whether text is null, empty or only spaces."""
    return f"(coalesce(trim({text}, ' '), '') = '')"


def parse_count_sql(text: str) -> str:
    """Build SQL that parses text as an integer count, or returns null if it is invalid."""
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS INTEGER), NULL)"


def parse_coordinate_sql(text: str, limit: int) -> str:
    """Build SQL that parses a coordinate in [-limit, limit], or returns null if it is invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)? *"
    return f"if(regexp_full_match({text}, '{pattern}') AND abs({value}) <= {limit}, {value}, NULL)"


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses a timestamp in any supported report format, or returns null."""
    text = f"trim({text}, ' ')"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
        THEN try_strptime(replace({text}, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d)?')
        THEN try_strptime({text}, ['%m/%d/%Y %H:%M', '%m/%d/%Y'])
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d\d( \d\d?:\d\d)?')
        THEN try_strptime(regexp_replace({text}, '^(\d+/\d+)/', '\1/20'),
                          ['%m/%d/%Y %H:%M', '%m/%d/%Y'])
    END"""


def parse_csv_sql(line: str) -> str:
    """Build SQL that splits a CSV line into fields, or returns null if it is malformed."""
    return f"""if(regexp_full_match({line}, '(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*'),
        list_transform(regexp_extract_all({line} || ',', '({_CSV_FIELD}),', 1),
                       lambda v: if(v[1] = '"', replace(v[2:-2], '""', '"'), v)), NULL)"""


def to_utc_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def bucket(days: int, time: str = "observation_date") -> str:
    """Build SQL for the start of a time bucket; DuckDB's default origin is 2000-01-03."""
    return f"time_bucket(INTERVAL {days} DAY, {time})"


def facts_sql(totals: str) -> str:
    """Build a subquery adding daily deltas and ``rise`` (null if the previous day is missing)."""
    return f"""(
        SELECT t.*, {per_metric("t.@_total::BIGINT - coalesce(p.@_total, 0) AS @_daily")},
               t.confirmed_total::BIGINT - p.confirmed_total AS rise
        FROM {totals} t LEFT JOIN {totals} p
          ON p.loc_id = t.loc_id AND p.observation_date = t.observation_date - 1)"""


def rollup_sql(facts: str, metric: str, days: int) -> str:
    """Build a subquery that aggregates one metric by location and time bucket."""
    return f"""(
        SELECT loc_id, {bucket(days)} AS bucket, max({metric}_total) AS running_total,
               sum({metric}_daily)::BIGINT AS "sum", avg({metric}_daily) AS "avg",
               max({metric}_daily) AS "max", min({metric}_daily) AS "min"
        FROM {facts} GROUP BY ALL)"""


def all_rollups_sql(facts: str) -> str:
    """Build a query that unions the 3-day and 7-day rollups of every metric."""
    return " UNION ALL ".join(
        f"SELECT '{metric}' AS metric, {days} AS width_days, * "
        f"FROM {rollup_sql(facts, metric, days)}"
        for metric in METRICS
        for days in (3, 7)
    )


COORDINATES_IN_RANGE = (
    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
)
HAS_VALID_LOCATION = (
    f"({COORDINATES_IN_RANGE} AND NOT (latitude = 0 AND longitude = 0))"
)

_SCALE = f"""if({COORDINATES_IN_RANGE} AND NOT (latitude = -45 AND longitude = 80),
    6370997 * sqrt(2 / (1 + sin(radians(45)) * sin(radians(latitude))
        + cos(radians(45)) * cos(radians(latitude)) * cos(radians(longitude + 100)))), NULL)"""
PROJECTED_XY = f"""
    {_SCALE} * cos(radians(latitude)) * sin(radians(longitude + 100)) AS x,
    {_SCALE} * (cos(radians(45)) * sin(radians(latitude))
        - sin(radians(45)) * cos(radians(latitude)) * cos(radians(longitude + 100))) AS y"""

KEYED_REPORTS = f"""(
    SELECT DISTINCT * REPLACE (coalesce(province_state, '') AS province_state,
                               {to_utc_sql("observation_date")} AS observation_date)
    FROM daily_reports WHERE country_region IS NOT NULL AND observation_date IS NOT NULL)"""

SERIES = f"""(
    SELECT province_state, country_region, observation_date, {per_metric("@")}, file_date, report_id
    FROM {KEYED_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY province_state, country_region, observation_date
                               ORDER BY file_date DESC, report_id DESC) = 1)"""

PLACE_IDS = """(
    SELECT coalesce(province_state, '') AS province_state, country_region, min(loc_id) AS loc_id
    FROM locations GROUP BY ALL)"""

FACTS = facts_sql("location_totals")

LATEST_TOTALS = """(
    SELECT * FROM location_totals
    QUALIFY observation_date = max(observation_date) OVER (PARTITION BY loc_id))"""

LATEST_REVISIONS = f"""(
    SELECT loc_id, observation_date, {per_metric("@_total")}
    FROM total_revisions WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loc_id, observation_date
                               ORDER BY revision_id DESC) = 1)"""

REVISED_FACTS = facts_sql(
    f"""(
    FROM {LATEST_REVISIONS} UNION ALL
    FROM location_totals ANTI JOIN {LATEST_REVISIONS} r USING (loc_id, observation_date))"""
)

REPORT_DATE = r"""if(regexp_full_match(file_name, '\d\d-\d\d-\d{4}\.csv'),
    try_strptime(file_name, '%m-%d-%Y.csv')::DATE, NULL)"""

NUMBERED_LINES = f"""(
    SELECT *, {REPORT_DATE} AS file_date,
           row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS line_no
    FROM report_lines)"""

REPORT_HEADERS = f"""(
    SELECT file_name, file_date, header, len({parse_csv_sql("header")})::INTEGER AS header_fields
    FROM (SELECT *, if(line[1] = chr(65279), line[2:], line) AS header FROM {NUMBERED_LINES})
    WHERE line_no = 1 AND file_date IS NOT NULL)"""

PARSED_LINES = f"""(
    SELECT *, CASE
        WHEN NOT coalesce(len(f) = header_fields, false) THEN 'ragged'
        WHEN {" AND ".join(blank(f"f[{n}]") for n in range(1, 7))} THEN 'empty'
        WHEN {blank("f[2]")} THEN 'missing_country'
        WHEN {blank("f[3]")} THEN 'missing_time'
        WHEN observation_date IS NULL THEN 'bad_time'
        WHEN confirmed IS NULL AND NOT {blank("f[4]")} OR deaths IS NULL AND NOT {blank("f[5]")}
          OR recovered IS NULL AND NOT {blank("f[6]")} THEN 'bad_count'
    END AS fault
    FROM (
        SELECT *, f[1] AS province_state, f[2] AS country_region,
               {parse_timestamp_sql("f[3]")} AS observation_date, {parse_count_sql("f[4]")} AS confirmed,
               {parse_count_sql("f[5]")} AS deaths, {parse_count_sql("f[6]")} AS recovered
        FROM (SELECT *, {parse_csv_sql("line")} AS f FROM {NUMBERED_LINES} WHERE line_no > 1)
        JOIN {REPORT_HEADERS} USING (file_name, file_date)))"""

SHEET_ROWS = "({})".format(
    per_metric(
        """SELECT '@' AS metric, row_pos, coalesce(province_state, '') AS province_state,
                  coalesce(country_region, '') AS country_region, latitude, longitude,
                  row_number() OVER (ORDER BY row_pos) AS row_no FROM wide_@""",
        " UNION ALL ",
    )
)

_RAW_CELLS = per_metric(
    "SELECT '@' AS metric, * FROM wide_@ UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^d_')))",
    " UNION ALL ",
)
SHEET_CELLS = f"""(
    SELECT metric, row_pos, province_state, country_region,
           strptime(day, 'd_%m_%d_%y')::DATE AS observation_date, cell,
           {parse_count_sql("cell")} AS observation_count
    FROM ({_RAW_CELLS}))"""

SHEET_IDS = f"""(
    SELECT province_state, country_region, min(row_no) AS loc_id
    FROM {SHEET_ROWS} WHERE metric = 'confirmed' GROUP BY ALL)"""

PLACE_DAYS = f"""(
    SELECT r.province_state, r.country_region, observation_date, count(*) AS metrics,
           {per_metric("max(observation_count) FILTER (metric = '@') AS @_total")}
    FROM (SELECT metric, province_state, country_region, min(row_pos) AS row_pos
          FROM {SHEET_ROWS} GROUP BY ALL) r
    JOIN {SHEET_CELLS} USING (metric, row_pos)
    WHERE observation_count IS NOT NULL GROUP BY ALL)"""

SHEET_TOTALS = f"""(
    SELECT loc_id, observation_date, {per_metric("@_total")}
    FROM {PLACE_DAYS} JOIN {SHEET_IDS} USING (province_state, country_region) WHERE metrics = 3)"""
