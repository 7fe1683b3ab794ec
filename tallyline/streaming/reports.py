"""Streaming jobs that update tables from incoming reports.

These jobs use no watermark, because reports and corrections can arrive arbitrarily late. Where
streaming state would otherwise grow with the number of reports, the stored table holds the state
instead, and each batch reads only the affected weeks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.model import METRICS, PLACE, REPORT_VERSION, TIME
from tallyline.operators.versions import get_latest_versions
from tallyline.plans import schema
from tallyline.plans.places import deduplicate_locations
from tallyline.plans.staging import merge_reports, validate_reports
from tallyline.session import materialize, run_concurrently
from tallyline.sinks.catalog import Store, TableSpec
from tallyline.sinks.loading import append_new, replace_days, upsert
from tallyline.sinks.rollups import refresh_rollup
from tallyline.sources.files import number_scanned_rows, scan_text
from tallyline.sources.reports import (
    parse_report_lines,
    collect_report_days,
    extract_report_headers,
)
from tallyline.sources.tables import load_table
from tallyline.streaming.feeds import MAX_FILE_AGE, for_each_batch, replay


def watch_report_folder(
    folder: str, checkpoint: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load the valid lines of each new report into ``report_rows``; quarantine rejected lines.

    Report files must be added to the folder atomically. Each batch overwrites its own dates in
    both tables, so reprocessing a batch is idempotent.
    """
    spark = store.spark
    stream = scan_text(spark.readStream.option("maxFileAge", MAX_FILE_AGE), folder)

    def load_batch(batch: DataFrame) -> None:
        lines = number_scanned_rows(batch, "line_pos", folder)
        days = collect_report_days(lines)
        headers = extract_report_headers(lines)
        parsed = materialize(parse_report_lines(lines, headers)).withColumnsRenamed(
            {"line_pos": "line_no", "fault": "reason"}
        )
        valid = parsed.filter("reason IS NULL")
        rejected = parsed.filter("reason != 'empty'")
        run_concurrently(
            spark,
            lambda: replace_days(valid, store.table(schema.REPORT_ROWS), days),
            lambda: replace_days(rejected, store.table(schema.REJECTED_LINES), days),
        )

    return for_each_batch(stream, load_batch, checkpoint, every)


def keep_series(
    reports: DataFrame, checkpoint: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of staged reports into ``series``."""
    return for_each_batch(
        reports, partial(merge_reports, store=store), checkpoint, every
    )


def keep_change_view(
    reports: DataFrame, checkpoint: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch into ``series`` and refresh the affected ``daily_change`` buckets."""
    merge_batch = partial(merge_reports, store=store, rollups=[schema.DAILY_CHANGE])
    return for_each_batch(reports, merge_batch, checkpoint, every)


def keep_weekly_buckets(
    reports: DataFrame, checkpoint: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``weekly_reports``, deduplicating redelivered reports."""

    def update_rollup(batch: DataFrame) -> None:
        distinct_reports = store.table(schema.DISTINCT_REPORTS)
        append_new(batch, distinct_reports)
        refresh_rollup(distinct_reports, schema.WEEKLY_REPORTS, batch)

    return for_each_batch(
        validate_reports(reports).rows, update_rollup, checkpoint, every
    )


def keep_latest_by_place(
    reports: DataFrame,
    checkpoint: str,
    store: Store,
    locations: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``latest_by_place``. Streaming state holds one report per place."""
    order_cols = [TIME, *REPORT_VERSION]
    counts = validate_reports(reports).rows.select(*PLACE, *order_cols, *METRICS)
    latest = get_latest_versions(counts, PLACE, order_cols)
    location_lookup = deduplicate_locations(locations, "continent")

    def upsert_batch(batch: DataFrame) -> None:
        upsert(
            batch.join(location_lookup, list(PLACE), "left"),
            store.table(schema.LATEST_BY_PLACE),
        )

    return for_each_batch(latest, upsert_batch, checkpoint, every)


def stream_upsert_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all staged reports into ``series`` and return the result."""
    return _replay_and_read_result(spark, sf_dir, keep_series, schema.SERIES)


def stream_change_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two-day change view after streaming reports, including late and revised ones."""
    return _replay_and_read_result(
        spark, sf_dir, keep_change_view, schema.DAILY_CHANGE.spec
    )


def stream_weekly_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of streamed reports and each metric's maximum per place and week."""
    return _replay_and_read_result(
        spark, sf_dir, keep_weekly_buckets, schema.WEEKLY_REPORTS.spec
    )


def stream_latest_by_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each place's latest counts, location and continent after streaming the reports."""
    job = partial(
        keep_latest_by_place, locations=load_table(spark, sf_dir, "locations")
    )
    return _replay_and_read_result(spark, sf_dir, job, schema.LATEST_BY_PLACE)


def _replay_and_read_result(
    spark: SparkSession,
    folder: str,
    job: Callable[..., StreamingQuery],
    result: TableSpec,
) -> DataFrame:
    store = Store.scratch(spark)
    replay(
        load_table(spark, folder, "daily_reports"),
        "arrived_at",
        partial(job, store=store),
    )
    return store.table(result).read()
