"""Outbreak models: growth rates, case-to-death lag and case curve clustering."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    transform,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from tallyline.functions.times import day_bucket
from tallyline.model import TIME
from tallyline.operators.joins import join_dimension
from tallyline.operators.series import derive_deltas
from tallyline.operators.skew import with_group_aggregates
from tallyline.session import materialize
from tallyline.sources.tables import load_table

# A slope below this is floating-point noise on a flat series.
_FLAT_SLOPE_TOLERANCE = 1e-7
_KMEANS_SEED = 7


def fit_growth_rates(
    spark: SparkSession, sf_dir: str, width_days: int = 14, min_days: int = 5
) -> DataFrame:
    """Fit the exponential growth rate and doubling time per location and ``width_days`` bucket."""
    totals = load_table(spark, sf_dir, "location_totals").filter("confirmed_total > 0")
    log_total = log("confirmed_total")
    day_offset = datediff(TIME, "bucket")
    slope = regr_slope(log_total, day_offset)
    rate = col("growth_rate")
    return (
        totals.withColumn("bucket", day_bucket(width_days, TIME))
        .groupBy("loc_id", "bucket")
        .agg(
            count("*").cast("int").alias("day_count"),
            when(F.abs(slope) < _FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("growth_rate"),
            exp(regr_intercept(log_total, day_offset)).alias("start_level"),
        )
        .filter(col("day_count") >= min_days)
        .withColumn("doubling_days", when(rate > 0, math.log(2) / rate))
    )


def fit_death_lag(
    spark: SparkSession, sf_dir: str, max_lag: int = 21, min_pairs: int = 14
) -> DataFrame:
    """Find each country's best-fit lag from new cases to new deaths, with its fatality ratio."""
    totals = load_table(spark, sf_dir, "location_totals")
    delta_names = {"confirmed_total": "cases", "deaths_total": "deaths"}
    deltas = derive_deltas(
        totals, ["loc_id"], TIME, delta_names, on_gap="null"
    ).dropna()
    daily = materialize(
        join_dimension(
            deltas, load_table(spark, sf_dir, "locations"), "loc_id", ["country_region"]
        )
        .groupBy("country_region", TIME)
        .agg(
            *[
                F.sum(name).cast("decimal(18)").alias(name)
                for name in delta_names.values()
            ]
        )
    )
    lagged_cases = (
        daily.drop("deaths")
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag))))
        .withColumn(TIME, date_add(TIME, "lag_days"))
    )
    cases, deaths = col("cases"), col("deaths")
    regression_sums = (
        lagged_cases.join(daily.drop("cases"), ["country_region", TIME])
        .groupBy("country_region", "lag_days")
        .agg(
            count("*").cast("int").alias("pair_count"),
            F.sum(cases * cases).alias("cc"),
            F.sum(cases * deaths).alias("cd"),
            F.sum(deaths * deaths).alias("dd"),
        )
        .filter((col("pair_count") >= min_pairs) & (col("cc") > 0))
    )
    ratio = (col("cd").cast("double") / col("cc")).alias("fatality_ratio")
    best = F.min(
        struct(_mean_squared_residual(), "lag_days", ratio, "pair_count")
    ).alias("best")
    return (
        regression_sums.groupBy("country_region")
        .agg(best)
        .select(
            "country_region", "best.lag_days", "best.fatality_ratio", "best.pair_count"
        )
    )


def compute_curve_shapes(
    totals: DataFrame, days: list[date], min_peak: int
) -> DataFrame:
    """Return each location's ``peak`` and ``shape`` (fraction of the peak reached by each day)."""
    total = col("confirmed_total")
    running_max = [
        coalesce(F.max(when(col(TIME) <= day, total)), lit(0)) for day in days
    ]
    curves = totals.groupBy("loc_id").agg(
        F.max(total).alias("peak"), array(*running_max).alias("curve")
    )
    shape = transform("curve", lambda value: value / col("peak"))
    return curves.filter(col("peak") >= min_peak).select(
        "loc_id", "peak", shape.alias("shape")
    )


def cluster_shapes(shapes: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` label for each ``shape`` and its ``distance`` to the centroid."""
    shapes = materialize(shapes)
    size_row = shapes.select(array_size("shape")).first()
    if size_row is None:
        return shapes.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(
        k=num_clusters, maxIter=50, tol=1e-3, seed=_KMEANS_SEED, predictionCol="cluster"
    )
    labelled = kmeans.fit(vectors).transform(vectors).drop("features")
    centroid = array(*[avg(col("shape")[i]) for i in range(size_row[0])]).alias("mean")
    squared_diffs = zip_with("shape", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = with_group_aggregates(labelled, ["cluster"], centroid)
    return with_centroids.withColumn("distance", distance).drop("mean")


def cluster_curve_shapes(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2020, 1, 26),
    num_weeks: int = 13,
    min_peak: int = 100,
    num_clusters: int = 4,
) -> DataFrame:
    """Cluster locations by their peak-normalised case curves."""
    days = [first_day + timedelta(weeks=week) for week in range(num_weeks)]
    shapes = compute_curve_shapes(
        load_table(spark, sf_dir, "location_totals"), days, min_peak
    )
    return cluster_shapes(shapes, num_clusters).select(
        "loc_id", "peak", "cluster", "distance"
    )


def _mean_squared_residual() -> Column:
    """Return the mean squared residual of the least-squares fit through the origin.

    Uses exact decimal arithmetic to preserve ties, falling back to doubles beyond 38 digits.
    """
    cc, cd, dd = col("cc"), col("cd"), col("dd")
    exact = try_subtract(try_multiply(dd, cc), try_multiply(cd, cd)).cast("double")
    approximate = dd.cast("double") * cc - cd.cast("double") * cd
    return coalesce(exact, approximate) / (cc.cast("double") * col("pair_count"))
