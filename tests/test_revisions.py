"""Tests that stored facts and rollups match a full rebuild after revisions and expiry."""

import random
from datetime import date, timedelta

import pytest

from tallyline.operators import key_filter
from tallyline.plans import schema
from tallyline.plans.facts import store_facts, with_daily_deltas
from tallyline.plans.revisions import find_affected_days, revise_facts
from tallyline.plans.rollups import rebuild_metric_rollups, refresh_metric_rollups
from tallyline.session import materialize
from tallyline.sinks.rollups import drop_chunks_before
from tallyline.streaming import totals as streams
from tallyline.streaming.feeds import stream_files
from tests.support import assert_rows, to_ddl, make_df, collect_rows, utc


def march(day):
    return date(2020, 3, 1) + timedelta(days=day - 1)


def revisions(spark, *rows):
    """Build a revision feed for location 1 from (revision id, day of March, confirmed total) rows."""
    feed_rows = [
        (revision_id, utc("2020-04-01"), 1, march(day), total, 0, 0)
        for revision_id, day, total in rows
    ]
    return make_df(spark, to_ddl(schema.REVISION_FEED_SCHEMA), feed_rows)


@pytest.fixture
def facts(spark, store):
    """Store ten new cases a day from Monday, 2 March, to Sunday, 22 March, omitting the 12th."""
    days = [day for day in range(2, 23) if day != 12]
    rows = [
        (location, march(day), 10 * day, 0, 0) for location in (1, 2) for day in days
    ]
    return store_facts(make_df(spark, to_ddl(schema.DAY_TOTALS.columns), rows), store)


def assert_rollups_match(facts):
    for rollup in schema.METRIC_ROLLUPS.values():
        assert_rows(
            facts.store.table(rollup.spec).read(), rollup.aggregate(facts.read())
        )


def test_revision_updates_revised_day_and_next_day(spark, store, facts):
    last_week_path = facts.location(march(16))
    feed = revisions(
        spark, (1, 8, 1), (2, 8, 85), (3, 12, 121), (4, 4, 40), (5, 20, None)
    )
    assert_rows(
        revise_facts(feed, store).select(
            "observation_date", "confirmed_daily", "change"
        ),
        [
            (march(8), 15, "revised"),
            (march(9), 5, "knock_on"),
            (march(12), 11, "inserted"),
            (march(13), 9, "knock_on"),
        ],
    )
    assert facts.location(march(16)) == last_week_path

    files_before = sorted(facts.scan().inputFiles())
    assert revise_facts(feed.union(revisions(spark, (0, 4, 999))), store).isEmpty()
    assert sorted(facts.scan().inputFiles()) == files_before
    rejected_df = (
        store.table(schema.REJECTED_REVISIONS).read().select("revision_id", "reason")
    )
    assert_rows(rejected_df, [(5, "confirmed_total_null")])


def test_stream_recovers_from_interruption_before_rollup_refresh(
    spark, store, facts, tmp_path, stop_at, at_scale
):
    def run_stream():
        feed = stream_files(spark, str(tmp_path / "feed"), schema.REVISION_FEED_SCHEMA)
        streams.keep_rollups(feed, str(tmp_path / "progress"), store).awaitTermination()

    rebuild_metric_rollups(facts)
    revisions(spark, (2, 8, 85), (3, 23, 300)).write.parquet(
        str(tmp_path / "feed" / "1")
    )
    with stop_at(streams, "refresh_metric_rollups"):
        run_stream()
    assert facts.read().filter("revision_id IS NOT NULL").count() == 2
    run_stream()
    assert_rollups_match(facts)


def test_out_of_order_batches_match_full_rebuild(spark, store, facts):
    rng = random.Random(4)
    feed = [
        (revision_id, rng.randint(-2, 27), rng.randint(0, 3) * 50)
        for revision_id in range(30)
    ]
    totals = {(loc, day): total for loc, day, total, *_ in collect_rows(facts.read())}
    totals |= {(1, march(day)): total for _, day, total in feed}
    rng.shuffle(feed)
    for rows in (feed[:12], feed[10:22], feed[20:]):
        batch = revisions(spark, *rows)
        revise_facts(batch, store)
        refresh_metric_rollups(facts, find_affected_days(batch))
    final_rows = [(*key, total, 0, 0) for key, total in totals.items()]
    rebuilt = with_daily_deltas(
        make_df(spark, to_ddl(schema.DAY_TOTALS.columns), final_rows)
    )
    assert_rows(facts.read().drop("revision_id"), rebuilt)
    assert_rollups_match(facts)


def store_two_weeks(spark, store, locations):
    """Store facts and rollups with ten daily cases per location; return facts and totals by key."""
    totals = {
        (loc, march(day)): 10 * day for loc in range(locations) for day in range(2, 16)
    }
    facts = store_facts(day_totals(spark, totals), store)
    rebuild_metric_rollups(facts)
    return facts, totals


def day_totals(spark, totals):
    rows = [(*key, total, 0, 0) for key, total in totals.items()]
    return make_df(spark, to_ddl(schema.DAY_TOTALS.columns), rows)


def make_revision_feed(spark, totals):
    rows = [
        (revision_id, utc("2020-04-01"), *key, totals[key], 0, 0)
        for revision_id, key in enumerate(totals)
    ]
    return make_df(spark, to_ddl(schema.REVISION_FEED_SCHEMA), rows)


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_tables(
    spark, store, at_scale, task_metrics
):
    facts, totals = store_two_weeks(spark, store, locations=2000)
    revised = {(day, march(day)): 7 for day in range(2, 16, 2)}
    batch = make_revision_feed(spark, revised)

    def merge_batch():
        revise_facts(batch, store)
        refresh_metric_rollups(facts, find_affected_days(batch))

    shuffle_metrics = [
        task["Shuffle Write Metrics"] for task in task_metrics(merge_batch)
    ]
    assert (
        0
        < sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < len(totals) / 20
    )
    assert_rows(
        facts.read().drop("revision_id"),
        with_daily_deltas(day_totals(spark, totals | revised)),
    )
    assert_rollups_match(facts)


def test_key_filter_false_positives_leave_rows_unchanged(
    spark, store, at_scale, monkeypatch
):
    monkeypatch.setattr(key_filter, "_MAX_BLOCKS", 1)
    facts, totals = store_two_weeks(spark, store, locations=600)
    revised = {(location, march(4)): 7 for location in range(150)}
    batch = make_revision_feed(spark, revised)
    original_facts = materialize(facts.read())
    revise_facts(batch, store)
    assert_rows(
        facts.read().drop("revision_id"),
        with_daily_deltas(day_totals(spark, totals | revised)),
    )

    refresh_metric_rollups(facts, find_affected_days(batch).filter("loc_id < 100"))
    refreshed = (
        facts.read()
        .filter("loc_id < 100")
        .union(original_facts.filter("loc_id >= 100"))
    )
    for rollup in schema.METRIC_ROLLUPS.values():
        assert_rows(store.table(rollup.spec).read(), rollup.aggregate(refreshed))


def test_expiry_cascades_to_rollups(facts):
    rebuild_metric_rollups(facts)
    last_week_path = facts.location(march(16))
    for cutoff, expected_chunks in (
        (march(15), {march(9), march(16)}),
        (march(16), {march(16)}),
    ):
        drop_chunks_before(facts, cutoff, list(schema.METRIC_ROLLUPS.values()))
        assert (
            facts.chunks() == expected_chunks
            and facts.location(march(16)) == last_week_path
        )
        assert_rollups_match(facts)
    drop_chunks_before(facts, date(2021, 1, 1), list(schema.METRIC_ROLLUPS.values()))
    assert facts.read().isEmpty()
    assert_rollups_match(facts)


def test_revisions_do_not_restore_or_double_count_expired_days(spark, store, facts):
    original_facts = materialize(facts.read())
    feed = revisions(spark, (1, 8, 1), (2, 9, 93))
    drop_chunks_before(facts, march(10))
    changes = revise_facts(feed, store).select("observation_date", "confirmed_daily")
    assert_rows(changes, [(march(9), 13), (march(10), 7)])
    rejected_df = (
        store.table(schema.REJECTED_REVISIONS).read().select("revision_id", "reason")
    )
    assert_rows(rejected_df, [(1, "expired")])
    facts.replace(original_facts)
    assert revise_facts(feed, store).count() == 3


def test_refresh_matches_rebuild_when_expiry_precedes_first_rollup(spark, facts):
    facts.store.table(schema.METRIC_ROLLUPS["3days"].spec)
    drop_chunks_before(facts, march(10), list(schema.METRIC_ROLLUPS.values()))
    refresh_metric_rollups(facts, find_affected_days(revisions(spark, (1, 17, 1))))
    assert_rollups_match(facts)


def test_first_day_after_expiry_uses_last_expired_total_as_baseline(spark, store):
    totals = make_df(
        spark, to_ddl(schema.DAY_TOTALS.columns), [(1, march(8), 80, 0, 0)]
    )
    facts = store_facts(totals, store)
    for cutoff in (march(10), march(10), march(3)):
        drop_chunks_before(facts, cutoff)
    feed = revisions(spark, (1, 8, 1), (2, 9, 93))
    revise_facts(feed, store)
    assert_rows(
        facts.read().select("observation_date", "confirmed_daily"), [(march(9), 13)]
    )
    files_before = facts.scan().inputFiles()
    assert (
        revise_facts(feed, store).isEmpty()
        and facts.scan().inputFiles() == files_before
    )
