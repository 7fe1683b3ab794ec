"""Tests that operators return the same rows with and without splitting skewed groups."""

import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id
from tallyline.operators.ordering import (
    apply_over_groups,
    assign_ids,
    first_rows,
    limit_rows,
)
from tallyline.operators.ranking import group_medians, top_k_per_group
from tallyline.operators.skew import Lookup, detect_skew, salted_join
from tallyline.operators.versions import get_latest_versions, build_version_history
from tests.support import assert_rows, make_df, collect_rows

SCHEMA = "key string, position bigint, value int"


def make_skewed_rows(
    keys=("hot", "hot", "hot", None, None, "warm"), values=(None, 1, 2, 3)
):
    rng = random.Random(1)
    positions = [*rng.sample(range(-500, 500), 238), -(2**62), 2**62]
    rows = [(rng.choice(keys), position, rng.choice(values)) for position in positions]
    return rows + [(f"cold {n}", position, n) for n in range(20) for position in (1, 2)]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_only_hot_keys_are_split(spark, at_scale):
    df = make_df(spark, SCHEMA, make_skewed_rows())
    split_counts = dict(
        collect_rows(df.select("key", detect_skew(df, ["key"]).pieces(["key"])))
    )
    assert split_counts["hot"] >= 10 and split_counts["cold 3"] == 1
    assert detect_skew(df, ["key", "position"]) is None


@pytest.mark.parametrize("stored", [False, True])
def test_broadcast_decision_uses_measured_size(spark, stored):
    def is_small(df):
        return Lookup(df, df.columns, stored).is_small

    assert is_small(spark.range(1000).selectExpr("repeat('x', 100) AS text"))
    assert not is_small(
        spark.range(1000).selectExpr("array(repeat('x', 100000)) AS texts")
    )
    assert is_small(spark.range(0))
    assert is_small(
        spark.range(9).join(spark.range(9).distinct().filter("hash(id) = 0"), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    left_df = make_df(spark, SCHEMA, make_skewed_rows())
    right_df = make_df(
        spark, "value bigint, label string", [(1, "a"), (1, "b"), (7, "c"), (None, "d")]
    )
    assert_rows(
        salted_join(left_df, right_df, ["value"], how),
        left_df.join(right_df, "value", how),
    )


def test_salting_distributes_hot_keys_across_partitions(spark, at_scale):
    df = spark.range(4000).selectExpr("id", "id % 2 AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_join(df, spark.range(2).toDF("key"), ["key"])
        partition_sizes = collect_rows(joined.groupBy(spark_partition_id()).count())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(size for _, size in partition_sizes) < 1000


def test_running_total_lag_and_lead_per_group(spark, at_any_scale):
    def add_window_columns(df, groups):
        df = groups.running_total(df, col("value"), "total")
        df = groups.neighbour(df, col("value"), "before", after=False)
        return groups.neighbour(df, col("value"), "after", after=True)

    rows, expected = make_skewed_rows(), []
    for group in group_by_key(rows).values():
        values = [None, *[value for _, _, value in group], None]
        for n, row in enumerate(group, 1):
            total = sum(filter(None, values[: n + 1]))
            expected.append((*row, total, values[n - 1], values[n + 1]))
    df = make_df(spark, SCHEMA, rows)
    assert_rows(
        apply_over_groups(df, ["key"], ["position"], add_window_columns), expected
    )


@pytest.mark.parametrize("limit", [0, 3, 5000, -1])
def test_first_rows_per_group(spark, at_scale, limit):
    rows = make_skewed_rows()
    numbered = [
        (*row, n)
        for group in group_by_key(rows).values()
        for n, row in enumerate(group, 1)
    ]
    result = first_rows(make_df(spark, SCHEMA, rows), ["key"], ["position"], limit, "n")
    assert_rows(result, [row for row in numbered if limit == -1 or row[-1] <= limit])


def test_ids_are_consecutive_across_partitions(spark):
    shuffled = spark.range(400_000).selectExpr(
        "id * 7919 % 400000 AS place", "md5(string(id))"
    )
    numbered = assign_ids(shuffled, ["place"], "number", first=10)
    assert numbered.rdd.getNumPartitions() > 1
    assert numbered.filter("number = place + 10").count() == 400_000
    assert assign_ids(spark.range(0), ["id"], "number").isEmpty()


def test_limit_sorts_nulls_last(spark):
    df = make_df(spark, "v int", [(None,), (2,), (1,)])
    assert collect_rows(limit_rows(df, 2, ["v"])) == [(1,), (2,)]
    assert limit_rows(df, -1, ["v"]).count() == 3


def test_top_k_includes_ties_and_medians_are_exact(spark, at_any_scale):
    rows = make_skewed_rows(keys=("hot", "hot", "warm"), values=range(-40, 40))
    rows += [("tied", position, 0) for position in range(30)]
    df = make_df(spark, SCHEMA, rows)
    ranked, medians = [], []
    for key, group in group_by_key(rows).items():
        values = [value for _, _, value in group]
        medians.append((key, len(values), float(statistics.median(values))))
        for row in group:
            rank = 1 + sum(value > row[2] for value in values)
            ranked.append((*row, rank, row[2] / sum(values) if sum(values) else None))
    top_k_df = top_k_per_group(df, ["key"], "value", 5).select(
        *df.columns, "rank", "share"
    )
    assert_rows(top_k_df, [row for row in ranked if row[3] <= 5])
    assert_rows(group_medians(df, ["key"], "value"), medians)


def test_version_history_and_latest_version_for_hot_key(spark, at_any_scale):
    rows = [
        (key, date(2020, 1, 1 + position % 3), position, value)
        for key, position, value in make_skewed_rows(
            keys=("hot", "hot", "warm"), values=(None, 1, 1, 1)
        )
    ]
    df = make_df(
        spark, "key string, day date, position bigint, value int", rows + rows[:50]
    )
    history, latest = [], []
    for key, group in groupby(
        sorted(rows, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        group = list(group)
        latest.append(group[-1])
        start_rows = [next(run) for _, run in groupby(group, key=lambda row: row[3])]
        end_dates = [row[1] for row in start_rows[1:]] + [None]
        history += [
            (key, row[3], n, row[1], end)
            for n, (row, end) in enumerate(zip(start_rows, end_dates), 1)
        ]
    assert_rows(
        build_version_history(df, ["key"], ["day", "position"], ["value"]), history
    )
    assert_rows(get_latest_versions(df, ["key"], ["day", "position"]), latest)


def test_version_boundaries_for_hot_key_are_computed_once(spark, at_scale):
    df = spark.range(100).selectExpr(
        "'hot' AS key", "DATE '2020-01-01' AS day", "id", "-id AS n"
    )
    history = build_version_history(df, ["key"], ["day", "id"], ["n"])
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("lag(") <= 1
