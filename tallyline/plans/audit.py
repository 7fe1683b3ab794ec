"""Audit report files without ingesting them."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tallyline.model import METRICS, SERIES_KEY
from tallyline.operators.columns import drop_empty_rows
from tallyline.operators.ordering import assign_ids, first_rows, number_rows
from tallyline.operators.skew import join_lookup
from tallyline.plans import schema
from tallyline.plans.progress import read_last_run, save_last_run
from tallyline.session import materialize
from tallyline.sinks.catalog import Store
from tallyline.sources.lines import clean_csv
from tallyline.sources.reports import (
    is_report_after,
    validate_report_files,
    parse_report_lines,
    extract_report_headers,
)
from tallyline.sources.tables import load_table


def audit_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line counts by category, validation status and a header-change flag per report."""
    reports = listing.filter(is_report_after(None)).select("file_name")
    headers = materialize(extract_report_headers(lines))
    ordered_headers = assign_ids(
        headers.join(reports, "file_name", "left_semi"), ["file_date"], "turn"
    )
    previous_headers = ordered_headers.select(
        (col("turn") + 1).alias("turn"), col("header").alias("before")
    )
    layouts = ordered_headers.join(previous_headers, "turn", "left").select(
        "file_name",
        "header_fields",
        (col("header") != col("before")).alias("layout_changed"),
    )
    validation_results = validate_report_files(parse_report_lines(lines, headers))
    count_columns = [
        name
        for name in validation_results.columns
        if name not in ("file_name", "accepted")
    ]
    return (
        reports.join(layouts, "file_name", "left")
        .join(validation_results, "file_name", "left")
        .fillna(
            {
                **dict.fromkeys(count_columns, 0),
                "accepted": True,
                "layout_changed": False,
            }
        )
        .select(
            "file_name", "header_fields", *count_columns, "accepted", "layout_changed"
        )
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid report lines, including duplicate keys, with ``line_no`` and ``reason``."""
    parsed = materialize(parse_report_lines(lines, extract_report_headers(lines)))
    key_columns = ["file_name", *SERIES_KEY]
    duplicate_keys = (
        parsed.filter("fault IS NULL")
        .groupBy(*key_columns)
        .agg(F.min("line_pos").alias("first_pos"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    reason = coalesce("fault", when(col("line_pos") > col("first_pos"), "repeated_key"))
    # Valid lines are needed for line numbering, but their text does not need to be shuffled.
    error_details = when(
        reason != "empty", struct("file_date", reason.alias("reason"), "line")
    )
    joined = join_lookup(parsed, duplicate_keys, key_columns, "left")
    projected = materialize(
        joined.select("file_name", "line_pos", error_details.alias("bad"))
    )
    numbered = number_rows(projected, ["file_name"], ["line_pos"], "data_line_no")
    line_no = (col("data_line_no") + 1).alias("line_no")
    return numbered.filter("bad IS NOT NULL").select("file_name", line_no, "bad.*")


def load_modified_lines(
    listing: DataFrame,
    lines: DataFrame,
    store: Store,
    marker: date,
    first_run_since: datetime,
) -> DataFrame:
    """Store and return the data lines of the reports modified since this job last ran.

    ``behind_marker`` flags modified reports dated on or before the ingest watermark, ``marker``.
    If nothing was modified, nothing is written and the result is empty. The run's start time is
    saved so that files modified during the run are picked up by the next one.
    """
    started_at = datetime.now(UTC)
    target = store.table(schema.MODIFIED_LINES)
    since = read_last_run(target) or first_run_since
    modified = listing.filter(is_report_after(None) & (col("modified_at") >= since))
    if modified.isEmpty():
        return target.read().limit(0)
    flagged = modified.withColumn("behind_marker", ~is_report_after(marker))
    modified_lines = join_lookup(lines, flagged, ["file_name"])
    numbered = number_rows(modified_lines, ["file_name"], ["line_pos"], "line_no")
    target.replace(numbered.filter("line_no > 1"))
    save_last_run(target, started_at)
    return target.read()


def audit_report_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the ingest to show which reports would load and why the others would be rejected."""
    listing = load_table(spark, sf_dir, "report_files")
    return audit_files(listing, load_table(spark, sf_dir, "report_lines"))


def quarantine_report_lines(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Quarantine invalid report lines with their line number and rejection reason for repair."""
    invalid_lines = find_invalid_lines(load_table(spark, sf_dir, "report_lines"))
    quarantine = (store or Store.scratch(spark)).table(schema.REJECTED_LINES)
    return quarantine.replace(invalid_lines).read().drop("file_date")


def read_modified_files(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    last_run: datetime = datetime(2021, 1, 20, tzinfo=UTC),
    marker: date = date(2021, 1, 18),
) -> DataFrame:
    """Return lines of recently modified reports, including those behind the ingest watermark."""
    listing = load_table(spark, sf_dir, "report_files")
    lines = load_table(spark, sf_dir, "report_lines")
    return load_modified_lines(
        listing, lines, store or Store.scratch(spark), marker, last_run
    )


def clean_report_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first six fields of all reports as raw text, dropping ragged and empty lines."""
    reports = load_table(spark, sf_dir, "report_lines").filter(is_report_after(None))
    columns = [*SERIES_KEY, *METRICS]
    cleaned = clean_csv(reports, columns, order="line_pos").rows
    return drop_empty_rows(cleaned, columns)


def limit_imported_rows(spark: SparkSession, sf_dir: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` data lines per file (-1 for all) to preview a transformation."""
    lines = load_table(spark, sf_dir, "report_lines")
    limit_with_header = limit + 1 if limit >= 0 else limit
    first_lines = first_rows(
        lines, ["file_name"], ["line_pos"], limit_with_header, "line_no"
    )
    row_no = (col("line_no") - 1).cast("int").alias("row_no")
    return first_lines.filter("line_no > 1").select("file_name", row_no, "line")
