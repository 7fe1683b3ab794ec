"""Tests for deltas, gap handling and time buckets on hand-written time series."""

from datetime import date

import pytest

from tallyline.operators.buckets import bucket_change, bucket_stats
from tallyline.operators.series import (
    derive_deltas,
    forward_fill_gaps,
    with_monotonic_totals,
    with_previous_values,
)
from tests.support import assert_rows, make_df, collect_rows, utc


@pytest.fixture
def totals(spark):
    """Return totals with a downward correction for location 1 and a gap for location 2."""
    series = {1: [1, 3, 6, 10, 9, 12], 2: [2, 4, None, 7, 8, 8]}
    rows = [
        (key, date(2020, 1, 22 + n), v)
        for key in series
        for n, v in enumerate(series[key])
    ]
    return make_df(
        spark,
        "id int, day date, total int",
        [row for row in rows if row[2] is not None],
    )


def column(df, name):
    return [value for (value,) in collect_rows(df.orderBy("id", "day").select(name))]


@pytest.mark.parametrize(
    "on_gap, expected",
    [
        ("reset", [1, 2, 3, 4, -1, 3, 2, 2, 7, 1, 0]),
        ("previous", [1, 2, 3, 4, -1, 3, 2, 2, 3, 1, 0]),
        ("null", [None, 2, 3, 4, -1, 3, None, 2, None, 1, 0]),
    ],
)
def test_deltas_follow_gap_policy(totals, on_gap, expected):
    deltas = derive_deltas(totals, ["id"], "day", {"total": "daily"}, on_gap=on_gap)
    assert column(deltas, "daily") == expected


def test_weekly_stats_use_max_total_and_ignore_missing_days(totals):
    deltas = derive_deltas(totals, ["id"], "day", {"total": "daily"})
    assert_rows(
        bucket_stats(deltas, ["id"], "day", {"cases": ("total", "daily")}, 7),
        [
            (1, date(2020, 1, 20), 10, 9, 1.8, 4, -1),
            (1, date(2020, 1, 27), 12, 3, 3.0, 3, 3),
            (2, date(2020, 1, 20), 8, 12, 3.0, 7, 1),
            (2, date(2020, 1, 27), 8, 0, 0.0, 0, 0),
        ],
    )


def test_forward_fill_and_monotonic_totals(totals):
    assert column(forward_fill_gaps(totals, ["id"], "day"), "total")[6:] == [
        2,
        4,
        4,
        7,
        8,
        8,
    ]
    repaired = with_monotonic_totals(totals, ["id"], "day", {"total": "capped"})
    assert column(repaired, "capped")[:6] == [1, 3, 6, 9, 9, 12]


def test_bucket_change_preserves_nulls_and_uses_latest_version(spark):
    rows = [
        ("a", utc("2020-02-29 10:00"), 1, 99),
        ("a", utc("2020-02-29 10:00"), 2, 10),
        ("a", utc("2020-03-01 10:00"), 1, 15),
        ("a", utc("2020-03-02 10:00"), 1, 21),
        ("b", utc("2020-02-29 09:00"), 1, None),
        ("b", utc("2020-03-01 09:00"), 1, 2),
    ]
    df = make_df(spark, "key string, time timestamp, version int, total int", rows)
    assert_rows(
        bucket_change(df, ["key"], "time", ["total"], 2, ["version"]),
        [
            ("a", utc("2020-02-29"), 10, 15, 5),
            ("a", utc("2020-03-02"), 21, 21, 0),
            ("b", utc("2020-02-29"), None, 2, None),
        ],
    )
