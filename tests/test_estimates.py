"""Compare approximate aggregates with exact results and check forecast and clustering quality."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
from pyspark.sql.functions import col, when

from tallyline.plans import schema
from tallyline.plans.common_sql import FACTS
from tallyline.plans.comparisons import QUANTILES, approx_daily_quantiles
from tallyline.plans.fits import cluster_curve_shapes, cluster_shapes
from tallyline.plans.forecast import (
    compute_forecast_errors,
    forecast_next_week,
    forecast_totals,
)
from tallyline.plans.places import approx_reporting_places
from tallyline.plans.staging import approx_column_statistics
from tallyline.sources.tables import load_table
from tests.support import (
    assert_rows,
    data_folder,
    to_ddl,
    connect_duckdb,
    make_df,
    collect_rows,
    read_table_rows,
)

TODAY = date(2020, 4, 14)


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_column_statistics_are_within_tolerance(spark):
    data_dir = data_folder("sf0.1")
    statistics = collect_rows(approx_column_statistics(spark, data_dir))
    assert [row[0] for row in statistics] == list(schema.REPORT_FEED_SCHEMA)
    for column, row_count, null_count, estimate in statistics:
        exact_aggs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        *counts, distinct_count = (
            connect_duckdb(data_dir)
            .execute(f"SELECT {exact_aggs} FROM daily_reports")
            .fetchone()
        )
        assert [row_count, null_count] == counts and is_near(estimate, distinct_count)


def test_approx_daily_quantiles_are_within_rank_tolerance(spark):
    data_dir = data_folder("sf0.1")
    sql = f"""
        SELECT observation_date, list(rise ORDER BY rise)
        FROM {FACTS} WHERE rise IS NOT NULL GROUP BY 1
    """
    deltas_by_day = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    for day, count, *estimates in collect_rows(approx_daily_quantiles(spark, data_dir)):
        deltas = deltas_by_day.pop(day)
        assert count == len(deltas) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            indexes = range(
                bisect_left(deltas, estimate), bisect_right(deltas, estimate)
            )
            assert any(
                abs(index + 1 - quantile * count) <= 0.005 * count + 1
                for index in indexes
            )
    assert not deltas_by_day


def test_approx_reporting_place_counts_are_within_tolerance(spark):
    data_dir = data_folder("sf0.01")
    sql = """
        SELECT DISTINCT country_region, file_date, count(*) OVER (days RANGE CURRENT ROW),
               count(DISTINCT place) OVER (days RANGE CURRENT ROW),
               count(DISTINCT place) OVER (days RANGE INTERVAL 6 DAY PRECEDING),
               count(DISTINCT place) OVER days
        FROM (SELECT *, coalesce(province_state, '') AS place FROM daily_reports)
        WHERE country_region IS NOT NULL
        WINDOW days AS (PARTITION BY country_region ORDER BY file_date)
    """
    exact_rows = sorted(connect_duckdb(data_dir).execute(sql).fetchall())
    approx_rows = sorted(collect_rows(approx_reporting_places(spark, data_dir)))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert min(actual[3:]) >= 1 and all(map(is_near, actual[3:], expected[3:]))


def test_forecast_beats_naive_baseline_without_data_leakage(spark):
    data_dir = data_folder("sf0.01")
    forecast_df = forecast_next_week(spark, data_dir)
    errors = compute_forecast_errors(forecast_df).first()
    assert (
        errors.locations >= 100 and errors.model_error <= 0.8 * errors.no_change_error
    )
    assert all(
        last <= predicted < np.inf
        for _, last, predicted, _ in collect_rows(forecast_df)
    )

    total = when(col("observation_date") > TODAY, 0).otherwise(col("confirmed_total"))
    masked_df = load_table(spark, data_dir, "location_totals").withColumn(
        "confirmed_total", total
    )
    rerun_df = forecast_totals(masked_df.repartition(5), TODAY)
    assert sorted(collect_rows(rerun_df)) == sorted(
        collect_rows(forecast_df.drop("actual_total"))
    )


def test_forecast_trains_on_older_history(spark):
    totals = [0, *[100] * 5, 101, 102, 103, *[103] * 12]
    february = [
        (1, date(2020, 2, day), total, 0, 0) for day, total in enumerate(totals, 1)
    ]
    recent = [(2, TODAY - timedelta(1), 0, 0, 0), (2, TODAY, 100, 0, 0)]
    ddl = to_ddl(schema.DAY_TOTALS.columns)
    [(*_, untrained)] = collect_rows(
        forecast_totals(make_df(spark, ddl, recent), TODAY)
    )
    [(*_, trained)] = collect_rows(
        forecast_totals(make_df(spark, ddl, february + recent), TODAY)
    )
    assert untrained == 800 and trained < 150


def test_forecast_extrapolates_recent_trend_without_training_data(spark):
    rows = [
        (1, TODAY, 5, 0, 0),
        (2, TODAY - timedelta(1), 1, 0, 0),
        (2, TODAY, 3, 0, 0),
    ]
    totals_df = make_df(spark, to_ddl(schema.DAY_TOTALS.columns), rows)
    assert_rows(forecast_totals(totals_df, TODAY), [(1, 5, 5.0), (2, 3, 17.0)])


def test_curve_clusters_are_compact_and_converged(spark):
    data_dir = data_folder("sf0.01")
    days = np.array(
        [date(2020, 1, 26) + timedelta(weeks=week) for week in range(13)] + [date.max]
    )
    curves = {}
    for row in read_table_rows(data_dir, "location_totals"):
        totals_as_of = (row["observation_date"] <= days) * row["confirmed_total"]
        curves[row["loc_id"]] = np.maximum(curves.get(row["loc_id"], 0), totals_as_of)

    clustered_rows = collect_rows(cluster_curve_shapes(spark, data_dir))
    ids, peaks, labels, distances = map(np.array, zip(*clustered_rows))
    expected_peaks = {
        loc_id: curve[-1] for loc_id, curve in curves.items() if curve[-1] >= 100
    }
    assert dict(zip(ids, peaks)) == expected_peaks
    shapes = np.array([curves[loc_id][:-1] / curves[loc_id][-1] for loc_id in ids])
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(ids)), labels])
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(distances**2) <= np.sum((shapes - shapes.mean(axis=0)) ** 2) / 2


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    for rows in ([], [([0.5, 1.0],)] * 3):
        clustered_df = cluster_shapes(make_df(spark, "shape array<double>", rows), 4)
        assert_rows(clustered_df.select("cluster", "distance"), [(0, 0.0)] * len(rows))
