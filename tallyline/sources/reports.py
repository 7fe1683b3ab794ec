"""Read and validate daily reports: one CSV file per day, named ``MM-dd-yyyy.csv``.

Reports are represented as *report lines*: ``file_name``, ``line_pos`` and ``line``, where
``line_pos`` is any number that orders the lines of a file. Header names vary between files, so
fields are mapped by position: province, country, time, the three counts and optional coordinates.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    struct,
    try_to_date,
    when,
)

from tallyline.folders import get_modification_times
from tallyline.functions.text import is_blank, parse_count
from tallyline.functions.times import parse_timestamp
from tallyline.functions.values import ColumnOrName, all_of, any_of, as_column
from tallyline.model import METRICS, SERIES_KEY, TIME
from tallyline.operators.columns import compute_once
from tallyline.sources.files import read_text_lines
from tallyline.sources.lines import field_at, extract_file_headers, with_fields

# Validation errors that reject the whole file. Ragged and empty lines are only skipped.
INVALID_FAULTS = ("missing_country", "missing_time", "bad_time", "bad_count")


def report_date(file_name: ColumnOrName = "file_name") -> Column:
    """Parse the date from a report's file name; return null for any other name.

    Order reports by this date, because file names do not sort chronologically across years.
    """
    is_report_name = as_column(file_name).rlike(r"\A\d\d-\d\d-(?!0000)\d{4}\.csv\z")
    return when(is_report_name, try_to_date(file_name, "MM-dd-yyyy'.csv'"))


def report_name(day: date) -> str:
    """Return the report file name for a date."""
    return f"{day.month:02}-{day.day:02}-{day.year:04}.csv"


def is_report_after(day: date | None) -> Column:
    """Check whether ``file_name`` is a report dated after ``day``; ``None`` matches any report."""
    return report_date().isNotNull() if day is None else report_date() > day


def list_reports(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``modified_at`` for each report in a folder, including empty files."""
    rows = [
        (report_name(day), mtime)
        for day, mtime in _modification_times(spark, folder).items()
    ]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp")


def read_new_files(
    spark: SparkSession, folder: str, after: date | None = None
) -> DataFrame:
    """Read the lines of reports dated after the given day, without opening older files."""
    days = [
        day
        for day in _modification_times(spark, folder)
        if after is None or day > after
    ]
    return _read_reports(spark, folder, days)


def read_if_modified(spark: SparkSession, folder: str, since: datetime) -> DataFrame:
    """Read the lines of reports modified at or after ``since``, regardless of report date."""
    days = [
        day
        for day, mtime in _modification_times(spark, folder).items()
        if mtime >= since
    ]
    return _read_reports(spark, folder, days)


def extract_report_headers(lines: DataFrame) -> DataFrame:
    """Return ``extract_file_headers`` output for report files only, with ``file_date`` added."""
    # Compute the date once per file so predicate pushdown does not evaluate it for every line.
    headers = compute_once(
        extract_file_headers(lines, "line_pos"), file_date=report_date()
    )
    return headers.filter("file_date IS NOT NULL")


def filter_lines_by_days(lines: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter lines to the given report dates, using a predicate that allows file pruning."""
    return lines.filter(col("file_name").isin(*map(report_name, days)))


def parse_report_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse data lines into typed columns and record the first validation error as ``fault``.

    ``headers`` comes from ``extract_report_headers``. ``fault`` is ``ragged``, ``empty``, one of
    ``INVALID_FAULTS``, or null for a valid line. Place names are not normalized, a missing province
    is ``''`` and a blank count is null.
    """
    columns = (*SERIES_KEY, *METRICS)
    field_exprs = {name: field_at(position) for position, name in enumerate(columns, 1)}
    split_lines = compute_once(with_fields(lines, headers, "line_pos"), **field_exprs)
    typed_lines = compute_once(
        split_lines,
        blank=struct(*[is_blank(name).alias(name) for name in columns]),
        **{TIME: parse_timestamp(TIME)},
        **{metric: parse_count(metric) for metric in METRICS},
    )
    blank_flags = col("blank")
    fault = (
        when(col("fields").isNull(), "ragged")
        .when(all_of(blank_flags[name] for name in columns), "empty")
        .when(blank_flags["country_region"], "missing_country")
        .when(blank_flags[TIME], "missing_time")
        .when(col(TIME).isNull(), "bad_time")
        .when(
            any_of(col(metric).isNull() & ~blank_flags[metric] for metric in METRICS),
            "bad_count",
        )
    )
    return typed_lines.select(
        *lines.columns, "file_date", *columns, fault.alias("fault")
    )


def validate_report_files(parsed_lines: DataFrame) -> DataFrame:
    """Return line counts by category and an ``accepted`` flag for each file with parsed lines.

    A file is rejected if it has any invalid line or a duplicate key among its valid lines.
    """
    fault = col("fault")
    key_cols = [when(fault.isNull(), col(name)).alias(name) for name in SERIES_KEY]
    line_counts = parsed_lines.groupBy("file_name", "fault", *key_cols).count()

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    file_stats = line_counts.groupBy("file_name").agg(
        F.sum("count").alias("data_lines"),
        count_lines_where(fault == "ragged").alias("ragged_lines"),
        count_lines_where(fault == "empty").alias("empty_lines"),
        count_lines_where(fault.isin(*INVALID_FAULTS)).alias("invalid_lines"),
        count_lines_where(fault.isNull()).alias("good_lines"),
        count_if(fault.isNull() & (col("count") > 1)).alias("repeated_keys"),
    )
    return file_stats.withColumn(
        "accepted", expr("invalid_lines = 0 AND repeated_keys = 0")
    )


def collect_report_days(df: DataFrame, after: date | None = None) -> list[date]:
    """Collect the sorted, distinct report dates in ``file_name``.

    There is at most one value per calendar day, so the result is small enough for the driver.
    """
    [days] = df.select("file_name").distinct().agg(collect_set(report_date())).first()
    return sorted(day for day in days if after is None or day > after)


def _modification_times(spark: SparkSession, folder: str) -> dict[date, datetime]:
    mtimes_by_day = {}
    for name, mtime in get_modification_times(spark, folder).items():
        with suppress(ValueError):
            day = datetime.strptime(name, "%m-%d-%Y.csv").date()
            if name == report_name(day):
                mtimes_by_day[day] = mtime
    return mtimes_by_day


def _read_reports(spark: SparkSession, folder: str, days: list[date]) -> DataFrame:
    lines = read_text_lines(spark, folder, names=[report_name(day) for day in days])
    return lines.withColumnRenamed("line_no", "line_pos")
