"""Filtered extracts and text exports for consumers outside Spark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    left,
    lit,
    map_from_arrays,
    regexp_replace,
    substring_index,
    when,
)

from tallyline.folders import require_empty
from tallyline.functions.text import empty_if_null, format_text, is_blank
from tallyline.model import METRICS, PLACE, SERIES_KEY, TIME, TOTALS
from tallyline.operators.buckets import get_latest_values
from tallyline.operators.filters import Facet, filter_facets, filter_regex
from tallyline.operators.reshape import pivot_long, union_tagged
from tallyline.operators.skew import Lookup, join_lookup
from tallyline.plans.imports import OUTLINE_COLUMNS, load_files, parse_outline_rows
from tallyline.plans.transform import assign_dataset_names
from tallyline.session import (
    materialize,
    materialize_with_summary,
    run_concurrently,
    new_scratch_folder,
)
from tallyline.sinks.files import safe_file_name
from tallyline.sinks.templates import Template, delimited_lines, html_table, json_cells
from tallyline.sinks.text import (
    write_batches,
    write_delimited,
    write_split,
    write_templated,
)
from tallyline.sources.csv_files import read_file_records
from tallyline.sources.csv_parts import scan_records
from tallyline.sources.files import decode_files, read_files, read_text_lines
from tallyline.sources.sheets import format_day_header
from tallyline.sources.tables import load_table

REPORT_COLUMNS = ("report_id", *SERIES_KEY, *METRICS)
SEPARATORS = {"csv": ",", "tsv": "\t"}

# Matches provinces annotated with a two-letter state code or the origin of the cases.
ANNOTATED_PROVINCE = r", [A-Z]{2}|\(From [A-Za-z]+\)"

MIDSIZE_OUTBREAK_FACETS = (
    {
        "kind": "list",
        "column": "country_region",
        "values": ["US", "Brelvania", "Korvath, South", "Veloresse", None],
    },
    {"kind": "range", "column": "confirmed", "start": 100, "end": 50_000},
    {
        "kind": "range",
        "column": TIME,
        "start": datetime(2020, 2, 1, tzinfo=UTC),
        "end": datetime(2020, 4, 1, tzinfo=UTC),
    },
    {"kind": "text", "column": "province_state", "text": "ay"},
)

LOCATION_JSON = (
    '{ "id" : ${loc_id}, "province" : ${province_state}, '
    '"country" : ${country_region}, "continent" : ${continent} }'
)
OUTLINE_JSON = '{"country":${country},"province":${province},"confirmed":${confirmed}}'

_MAX_FILENAME_KEY_LENGTH = 50


def filter_reports_by_pattern(
    spark: SparkSession,
    sf_dir: str,
    pattern: str = ANNOTATED_PROVINCE,
    column: str | None = "province_state",
) -> DataFrame:
    """Return reports where ``column`` (the first column if ``None``) matches a regex."""
    return filter_regex(_load_export_reports(spark, sf_dir), pattern, column)


def filter_reports_by_facets(
    spark: SparkSession, sf_dir: str, facets: Sequence[Facet] = MIDSIZE_OUTBREAK_FACETS
) -> DataFrame:
    """Return reports that match all the given list, range and text filters."""
    return filter_facets(_load_export_reports(spark, sf_dir), facets)


def export_delimited_reports(
    spark: SparkSession,
    sf_dir: str,
    output_folder: str | None = None,
    rows_per_file: int = 0,
) -> DataFrame:
    """Export deduplicated reports as both CSV and TSV, and return the records as written.

    Files are sized by bytes. Set ``rows_per_file`` for tools that have a row limit.
    """
    folder = output_folder or new_scratch_folder(spark, "reports")
    require_empty(spark, folder)
    multiline_count = count_if(concat_ws("", *PLACE).contains("\n"))
    reports = _load_export_reports(spark, sf_dir).distinct()
    reports, summary = materialize_with_summary(reports, line_breaks=multiline_count)

    def export_format(file_format: str) -> DataFrame:
        path = f"{folder}/{file_format}"
        separator = SEPARATORS[file_format]
        write_delimited(reports, path, separator, rows_per_file)
        if summary["line_breaks"]:
            records = scan_records(spark, path, separator)
        else:
            records = spark.read.text(path, lineSep="\n").toDF("line")
        return _extract_keyed_records(records, "report_id", separator)

    exported = run_concurrently(
        spark, *[partial(export_format, file_format) for file_format in SEPARATORS]
    )
    return union_tagged(dict(zip(SEPARATORS, exported)), "file_format")


def export_json_template(
    spark: SparkSession,
    sf_dir: str,
    output_folder: str | None = None,
    row: str = LOCATION_JSON,
    prefix: str = '{ "rows" : [',
    separator: str = ",",
    suffix: str = "] }",
) -> DataFrame:
    """Export locations using a text template, JSON-encoding each ``${column}`` value."""
    locations = load_table(spark, sf_dir, "locations")
    template = json_cells(
        locations.columns, row, prefix=prefix, separator=separator, suffix=suffix
    )
    folder = output_folder or new_scratch_folder(spark, "locations")
    write_templated(locations, folder, template, "json")
    return locations.select("loc_id", template.row.alias("rendered"))


def export_outline_records(
    spark: SparkSession,
    sf_dir: str,
    output_folder: str | None = None,
    mode: str = "record",
    row: str = OUTLINE_JSON,
    prefix: str = '{ "rows" : [ ',
    separator: str = ",",
    suffix: str = "] }",
) -> DataFrame:
    """Export one file per country block in the outline bulletins and return the file contents.

    In ``row`` mode every row is a record. Files are named ``<dataset>_<record_no>_<key>.json``,
    with the key sanitized and truncated. Duplicate keys, missing keys and special characters
    therefore cannot cause file name collisions.
    """
    if mode not in ("record", "row"):
        raise ValueError(f"mode is 'record' or 'row', not {mode!r}")
    folder = output_folder or new_scratch_folder(spark, "outlines")
    require_empty(spark, folder)
    files = load_files(spark, sf_dir, "outline")
    rows = materialize(parse_outline_rows(files))
    if mode == "row":
        rows = rows.withColumn("record_no", col("line_no") - 1)

    id_columns = ["file_name", "record_no"]
    record_key = F.max(when(~is_blank("country"), col("country"))).alias("record_key")
    records = join_lookup(
        rows.groupBy(*id_columns).agg(record_key),
        assign_dataset_names(files),
        ["file_name"],
    )
    slug = left(
        regexp_replace("record_key", "[^A-Za-z0-9]+", "-"),
        lit(_MAX_FILENAME_KEY_LENGTH),
    )
    file_name = safe_file_name(
        concat(concat_ws("_", "stem", "record_no", slug), lit(".json"))
    )
    name_lookup = Lookup(
        records.select(*id_columns, "record_key", file_name.alias("export_name")),
        id_columns,
    )

    template = json_cells(
        OUTLINE_COLUMNS, row, prefix=prefix, separator=separator, suffix=suffix
    )
    write_split(
        name_lookup.join(rows), folder, template, col("export_name"), ["line_no"]
    )
    file_contents = decode_files(read_files(spark, folder)).toDF("export_name", "text")
    exports = name_lookup.rows.join(file_contents, "export_name", "left")
    return exports.select(
        *name_lookup.rows.columns, empty_if_null("text").alias("rendered")
    )


def export_html_table(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export each location's latest totals as HTML tables, and return the table rows."""
    totals = load_table(spark, sf_dir, "location_totals")
    latest = get_latest_values(totals, ["loc_id"], TIME, [TIME, *TOTALS])
    locations = load_table(spark, sf_dir, "locations").select("loc_id", *PLACE)
    rows = materialize(locations.join(latest, "loc_id", "left"))
    template = html_table(rows.columns)
    write_templated(
        rows,
        output_folder or new_scratch_folder(spark, "latest_totals"),
        template,
        "html",
    )
    return rows.select("loc_id", template.row.alias("html"))


def export_split_by_day(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export the totals as one file per day, and return the lines of those files."""
    folder = output_folder or new_scratch_folder(spark, "daily_totals")
    template = Template.of_lines(
        concat_ws(";", "loc_id", *TOTALS), first="BEGIN", last="END"
    )
    file_name = format_text("totals_${observation_date}.txt")
    write_split(
        load_table(spark, sf_dir, "location_totals"),
        folder,
        template,
        file_name,
        ["loc_id"],
    )
    return read_text_lines(spark, folder)


def export_location_batches(
    spark: SparkSession,
    sf_dir: str,
    output_folder: str | None = None,
    rows_per_file: int = 1000,
) -> DataFrame:
    """Export locations in ID order as fixed-size CSV batches, and return their records."""
    folder = output_folder or new_scratch_folder(spark, "location_batches")
    locations = load_table(spark, sf_dir, "locations").select("loc_id", *PLACE)
    template = delimited_lines(locations.columns)
    write_batches(
        locations, folder, template, ["loc_id"], rows_per_file, "locations_%06d.csv"
    )
    return read_file_records(read_files(spark, folder)).filter("line_no > 1")


def export_wide_sheet(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Pivot the totals by date, export one wide sheet per metric, and return the records."""
    folder = output_folder or new_scratch_folder(spark, "sheets")
    require_empty(spark, folder)
    totals = load_table(spark, sf_dir, "location_totals")
    days = sorted(row[0] for row in totals.select(TIME).distinct().collect())
    # Unlike unpivot, explode preserves partitioning, so the pivot needs no additional shuffle.
    by_metric = explode(map_from_arrays(lit(list(METRICS)), array(*TOTALS)))
    long_totals = totals.repartition("loc_id").select(
        "loc_id", TIME, by_metric.alias("metric", "total")
    )
    headers = {day: format_day_header(day) for day in days}
    sheets = materialize(
        pivot_long(long_totals, ["metric", "loc_id"], TIME, "total", headers)
    )

    def export_metric(metric: str) -> DataFrame:
        path = f"{folder}/{metric}"
        write_delimited(sheets.filter(col("metric") == metric).drop("metric"), path)
        return _extract_keyed_records(spark.read.text(path).toDF("line"), "loc_id", ",")

    exported = run_concurrently(
        spark, *[partial(export_metric, metric) for metric in METRICS]
    )
    return union_tagged(dict(zip(METRICS, exported)), "metric")


def _load_export_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "daily_reports").select(*REPORT_COLUMNS)


def _extract_keyed_records(
    lines: DataFrame, key_column: str, separator: str
) -> DataFrame:
    """Drop header lines and extract each record's first field as the numeric ``key_column``."""
    first_field = substring_index("line", separator, 1).try_cast("bigint")
    records = lines.filter(~col("line").startswith(key_column))
    return records.select(first_field.alias(key_column), col("line").alias("record"))
