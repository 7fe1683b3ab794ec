"""Daily incremental ingest of report files into the keyed series and its downstream tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, lit, struct, when

from tallyline.functions.text import is_blank, parse_latitude, parse_longitude
from tallyline.model import METRICS, PLACE, POINT, SERIES_KEY
from tallyline.operators.columns import compute_once, project_points
from tallyline.operators.constraints import ValidationResult
from tallyline.plans import schema
from tallyline.plans.progress import read_marker, save_marker
from tallyline.session import materialize, run_concurrently
from tallyline.sinks.catalog import Store, Table
from tallyline.sinks.loading import compact_table, replace_days, replace_table, upsert
from tallyline.sinks.rollups import refresh_rollup
from tallyline.sources.lines import field_at, with_fields
from tallyline.sources.reports import (
    validate_report_files,
    filter_lines_by_days,
    parse_report_lines,
    read_new_files,
    collect_report_days,
    extract_report_headers,
    report_name,
)
from tallyline.sources.tables import load_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestSummary:
    """The files loaded and rejected by an ingest run, and the resulting series row count."""

    loaded_files: list[str]
    refused_files: list[str]
    series_rows: int
    # The snapshot always comes from the latest report, so review it if that report was rejected.
    snapshot_from_refused_file: bool = False


def ingest_reports(input_dir: str, store: Store) -> IngestSummary:
    """Load the reports added to ``input_dir`` since the last run. Intended as a scheduled job."""
    watermark = read_marker(store.table(schema.SERIES))
    return ingest_lines(read_new_files(store.spark, input_dir, watermark), store)


def ingest_lines(lines: DataFrame, store: Store) -> IngestSummary:
    """Load all reports after the store's watermark in one batch, as if applied in date order.

    Ragged lines and rejected files go to ``unloaded_lines``. Every step is idempotent and the
    watermark is saved last, so an interrupted run can safely be retried. Nothing is written if
    there are no new reports; otherwise only the affected weeks are read.
    """
    series = store.table(schema.SERIES)
    days = collect_report_days(lines, after=read_marker(series))
    if not days:
        return IngestSummary([], [], series.read().count())

    lines = filter_lines_by_days(lines, days)
    with_text = parse_report_lines(lines, extract_report_headers(lines))
    # Materialize raw text only for ragged lines; rejected files are re-read to recover theirs.
    is_ragged = col("fault") == "ragged"
    parsed = materialize(with_text.withColumn("line", when(is_ragged, col("line"))))
    rejected_reports = validate_report_files(parsed).filter("NOT accepted")
    rejected = [report_name(day) for day in collect_report_days(rejected_reports)]
    file_rejected = col("file_name").isin(rejected)
    valid_rows = parsed.filter(col("fault").isNull() & ~file_rejected)
    unloaded = parsed.filter(is_ragged & ~file_rejected).union(
        with_text.filter(file_rejected)
    )
    unloaded = unloaded.withColumn("reason", coalesce("fault", lit("refused_file")))

    def update_series() -> None:
        merged = upsert(valid_rows, series, order=["file_date"])
        run_concurrently(
            store.spark,
            lambda: refresh_rollup(series, schema.DAILY_CHANGE, merged.rows),
            lambda: compact_table(series, merged.chunks, column_statistics=False),
        )

    run_concurrently(
        store.spark,
        update_series,
        lambda: replace_days(unloaded, store.table(schema.UNLOADED_LINES), days),
        lambda: compact_table(_replace_snapshot(lines, days[-1], store)),
    )
    save_marker(series, days[-1])
    loaded = [name for name in map(report_name, days) if name not in rejected]
    is_latest_rejected = report_name(days[-1]) in rejected
    summary = IngestSummary(loaded, rejected, series.read().count(), is_latest_rejected)
    _log.info(
        "loaded %d files, refused %s; %d rows",
        len(loaded),
        rejected,
        summary.series_rows,
    )
    return summary


def parse_latest_locations(lines: DataFrame, headers: DataFrame) -> ValidationResult:
    """Parse and project one report's coordinates, keeping the last valid line for each place."""
    raw_fields = {
        name: field_at(pos) for name, pos in zip((*PLACE, *POINT), (1, 2, 7, 8))
    }
    parsed = compute_once(
        compute_once(with_fields(lines, headers, "line_pos"), **raw_fields),
        latitude=parse_latitude("latitude"),
        longitude=parse_longitude("longitude"),
    )
    reject_reason = (
        when(col("fields").isNull(), "ragged")
        .when(is_blank("country_region"), "missing_country")
        .when(col("latitude").isNull() | col("longitude").isNull(), "missing_point")
    )
    parsed = materialize(parsed.withColumn("fault", reject_reason).drop("fields"))
    last_line = F.max(struct("line_pos", *POINT)).alias("last")
    deduped = (
        parsed.filter("fault IS NULL")
        .groupBy(*PLACE)
        .agg(last_line)
        .select(*PLACE, "last.*")
    )
    rejected = parsed.join(deduped.select("line_pos"), "line_pos", "left_anti")
    return ValidationResult(
        project_points(deduped.drop("line_pos")),
        rejected.withColumn("reason", coalesce("fault", lit("repeated_place"))),
    )


def refresh_snapshot(lines: DataFrame, store: Store) -> Table:
    """Replace the location snapshot if there is a report newer than its watermark."""
    snapshot = store.table(schema.LOCATION_SNAPSHOT)
    if days := collect_report_days(lines, after=read_marker(snapshot)):
        _replace_snapshot(lines, days[-1], store)
    return snapshot


def snapshot_latest_locations(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Snapshot the latest report's places with their geographic and equal-area coordinates."""
    lines = load_table(spark, sf_dir, "report_lines")
    return refresh_snapshot(lines, store or Store.scratch(spark)).read()


def resume_report_ingest(
    spark: SparkSession, sf_dir: str, stop_after: date = date(2020, 12, 27)
) -> DataFrame:
    """Ingest through ``stop_after``, resume from the watermark, and return the second run's writes.

    Each row includes its source ``file_name`` and an ``action`` indicating whether its key was
    ``inserted`` or ``updated``.
    """
    lines = load_table(spark, sf_dir, "report_lines")
    store = Store.scratch(spark)
    series = store.table(schema.SERIES)
    ingest_lines(
        filter_lines_by_days(
            lines, (d for d in collect_report_days(lines) if d <= stop_after)
        ),
        store,
    )
    existing_keys = materialize(
        series.read().select(*SERIES_KEY, lit("updated").alias("action"))
    )
    ingest_lines(lines, store)
    upserted = series.read().filter(col("file_date") > stop_after)
    return upserted.join(existing_keys, list(SERIES_KEY), "left").select(
        *SERIES_KEY,
        *METRICS,
        date_format("file_date", "MM-dd-yyyy'.csv'").alias("file_name"),
        coalesce("action", lit("inserted")).alias("action"),
    )


def _replace_snapshot(lines: DataFrame, day: date, store: Store) -> Table:
    report_lines = filter_lines_by_days(lines, [day])
    places, rejected = parse_latest_locations(
        report_lines, extract_report_headers(report_lines)
    )
    snapshot, _ = run_concurrently(
        store.spark,
        lambda: replace_table(places, store.table(schema.LOCATION_SNAPSHOT)),
        lambda: store.table(schema.REJECTED_SNAPSHOT_LINES).replace(rejected),
    )
    save_marker(snapshot, day)
    return snapshot
