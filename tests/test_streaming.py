"""Test streaming jobs across restarts with synthetic late, revised and duplicate input."""

from datetime import date
from functools import partial

import pytest

from tallyline.plans import schema, staging
from tallyline.streaming import reports as streams
from tallyline.streaming.feeds import stream_files
from tallyline.streaming.totals import keep_weekly_peaks
from tests.support import assert_rows, to_ddl, make_df, utc, write_files, write_tables


def make_report(report_id, file_day, observed_at, confirmed):
    location_and_time = (None, "Aland", utc(observed_at))
    return (
        report_id,
        date(2020, 3, file_day),
        utc("2020-04-01"),
        *location_and_time,
        confirmed,
        0,
        0,
        1.0,
        1.0,
    )


FIRST_BATCH = [
    make_report(1, 3, "2020-03-02 10:00", 10),
    make_report(2, 5, "2020-03-03 10:00", 20),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    make_report(3, 20, "2020-03-02 10:00", 12),
    make_report(4, 4, "2020-03-03 10:00", 999),
]


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Append rows to a feed, then run a job from its checkpoint until all input is processed."""

    def append_and_run(job, rows, columns=schema.REPORT_FEED_SCHEMA):
        feed_dir = str(tmp_path / "feed")
        if rows:
            make_df(spark, to_ddl(columns), rows).write.mode("append").parquet(feed_dir)
        stream_df = stream_files(spark, feed_dir, columns)
        job(stream_df, str(tmp_path / "progress"), store).awaitTermination()

    return append_and_run


def test_change_view_recovers_after_failure_between_writes(store, deliver, stop_at):
    def read_change_view():
        changes_df = store.table(schema.DAILY_CHANGE.spec).read()
        return changes_df.select("confirmed_yesterday", "confirmed_today")

    deliver(streams.keep_change_view, FIRST_BATCH)
    with stop_at(staging, "refresh_rollup"):
        deliver(streams.keep_change_view, SECOND_BATCH)
    assert_rows(read_change_view(), [(10, 20)])
    deliver(streams.keep_change_view, [])
    assert_rows(read_change_view(), [(12, 20)])


def test_polling_job_processes_new_files_on_arrival(spark, store, tmp_path):
    feed_dir = write_files(tmp_path / "feed", {})
    stream_df = stream_files(spark, feed_dir, schema.REPORT_FEED_SCHEMA)
    query = streams.keep_series(
        stream_df, str(tmp_path / "progress"), store, every="1 second"
    )
    try:
        for rows, expected in (
            (FIRST_BATCH, [(10,), (20,)]),
            (SECOND_BATCH, [(12,), (20,)]),
        ):
            batch_df = make_df(spark, to_ddl(schema.REPORT_FEED_SCHEMA), rows)
            write_tables(tmp_path, delivery=batch_df)
            (tmp_path / "delivery.parquet").rename(f"{feed_dir}/{len(rows)}.parquet")
            query.processAllAvailable()
            assert_rows(store.table(schema.SERIES).read().select("confirmed"), expected)
    finally:
        query.stop()


def test_weekly_buckets_deduplicate_reports(store, deliver, stop_at):
    deliver(streams.keep_weekly_buckets, FIRST_BATCH * 2)
    with stop_at(streams, "refresh_rollup"):
        deliver(streams.keep_weekly_buckets, SECOND_BATCH)
    deliver(streams.keep_weekly_buckets, [])
    weekly_df = store.table(schema.WEEKLY_REPORTS.spec).read()
    counts_df = weekly_df.select("bucket", "report_count", "confirmed_max")
    assert_rows(counts_df, [(utc("2020-03-02"), 4, 999)])


def test_late_reports_do_not_overwrite_latest_counts(spark, store, deliver):
    ddl = (
        "loc_id bigint, province_state string, country_region string, continent string"
    )
    locations_df = make_df(
        spark, ddl, [(8, "", "Aland", "East"), (5, None, "Aland", None)]
    )
    for rows in (FIRST_BATCH, SECOND_BATCH):
        deliver(partial(streams.keep_latest_by_place, locations=locations_df), rows)
    latest_df = store.table(schema.LATEST_BY_PLACE).read()
    assert_rows(latest_df.select("confirmed", "loc_id", "continent"), [(20, 5, None)])


@pytest.mark.parametrize("watermark, days_in_first_week", [(None, 2), ("1 day", 1)])
def test_late_totals_are_dropped_only_with_watermark(
    store, deliver, watermark, days_in_first_week
):
    job = partial(keep_weekly_peaks, watermark=watermark)
    for days in ([2, 30], [3]):
        totals = [(1, date(2020, 3, day), day, 0, 0) for day in days]
        deliver(job, totals, schema.DAY_TOTALS.columns)
    assert_rows(
        store.table(schema.WEEKLY_PEAKS).read().select("bucket", "day_count"),
        [(date(2020, 3, 2), days_in_first_week), (date(2020, 3, 30), 1)],
    )


def test_report_ingestion_is_idempotent_after_checkpoint_loss(store, tmp_path):
    def ingest_files(checkpoint_name, files):
        report_dir = write_files(tmp_path / "reports", files)
        streams.watch_report_folder(
            report_dir, str(tmp_path / checkpoint_name), store
        ).awaitTermination()

    ingest_files(
        "progress",
        {"01-02-2021.csv": "p,c,t\n,A,1/1/21\n,A,never\n", "notes.txt": "a\nb\n"},
    )
    ingest_files("new progress", {"01-01-2021.csv": "p,c,t\n,,\n,B,1/1/21\n"})
    loaded_df = (
        store.table(schema.REPORT_ROWS)
        .read()
        .select("file_name", "line_no", "country_region")
    )
    assert_rows(loaded_df, [("01-02-2021.csv", 2, "A"), ("01-01-2021.csv", 3, "B")])
    rejected_df = store.table(schema.REJECTED_LINES).read()
    assert_rows(rejected_df.select("line_no", "reason"), [(3, "bad_time")])
