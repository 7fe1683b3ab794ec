"""Per-location time series analysis. Every query here shuffles once, by location."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    lag,
    size,
    try_divide,
    when,
)

from tallyline.functions.values import any_of, array_median, difference
from tallyline.model import DAILIES, FACT_KEY, METRICS, TIME, TOTALS
from tallyline.operators import series
from tallyline.plans.facts import with_daily_deltas, with_confirmed_delta
from tallyline.sources.tables import load_table

_LOCATION_KEYS = ["loc_id"]


def increments_across_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute increments since the last available day to avoid double-counting totals after a gap."""
    increment_columns = {
        total: f"{metric}_increment" for metric, total in zip(METRICS, TOTALS)
    }
    df = series.derive_deltas(
        _load_location_totals(spark, sf_dir),
        _LOCATION_KEYS,
        TIME,
        increment_columns,
        on_gap="previous",
    )
    days_since = datediff(
        TIME, lag(TIME).over(series.daily_window(_LOCATION_KEYS, TIME))
    )
    return df.select(
        *FACT_KEY, days_since.alias("days_since"), *increment_columns.values()
    )


def week_over_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each day, compare new cases in the trailing week with those in the week before."""
    df = _load_location_totals(spark, sf_dir)
    for weeks, name in ((1, "total_week_ago"), (2, "total_fortnight_ago")):
        lag_columns = {"confirmed_total": name}
        df = series.with_previous_values(
            df, _LOCATION_KEYS, TIME, lag_columns, timedelta(weeks=weeks)
        )
    this_week = difference("confirmed_total", "total_week_ago")
    last_week = difference("total_week_ago", "total_fortnight_ago")
    return df.select(
        *FACT_KEY,
        "confirmed_total",
        "total_week_ago",
        this_week.alias("new_this_week"),
        last_week.alias("new_last_week"),
        when(last_week > 0, this_week / last_week).alias("week_ratio"),
    )


def find_series_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing date ranges. The daily count after a gap is overstated by ``total_before``."""
    return series.find_gaps(
        _load_location_totals(spark, sf_dir), _LOCATION_KEYS, TIME, "confirmed_total"
    )


def fill_series_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per day for each series, forward-filling totals on missing days."""
    filled_df = series.forward_fill_gaps(
        _load_location_totals(spark, sf_dir), _LOCATION_KEYS, TIME
    )
    is_filled = col("source_date") < col(TIME)
    return filled_df.select(
        *FACT_KEY, "source_date", *TOTALS, is_filled.alias("is_filled")
    )


def repair_falling_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Make totals non-decreasing by propagating downward corrections to earlier days."""
    repaired_columns = {
        total: f"{metric}_repaired" for metric, total in zip(METRICS, TOTALS)
    }
    repaired_df = series.with_monotonic_totals(
        _load_location_totals(spark, sf_dir), _LOCATION_KEYS, TIME, repaired_columns
    )
    is_changed = any_of(
        col(total) != col(repaired) for total, repaired in repaired_columns.items()
    )
    return repaired_df.select(
        *FACT_KEY, *repaired_columns.values(), is_changed.alias("is_changed")
    )


def moving_average_7day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average new cases over the trailing seven calendar days to smooth out weekend dips."""
    trailing_window = series.days_around(_LOCATION_KEYS, TIME, -6, 0)
    return with_confirmed_delta(_load_location_totals(spark, sf_dir)).select(
        *FACT_KEY,
        "rise",
        count("rise").over(trailing_window).cast("int").alias("days_used"),
        avg("rise").over(trailing_window).alias("average_7d"),
    )


def flag_count_spikes(
    spark: SparkSession,
    sf_dir: str,
    baseline_days: int = 14,
    min_baseline_rises: int = 7,
    min_spike: int = 50,
    spike_factor: float = 5,
) -> DataFrame:
    """Return days whose new case count is negative or far above the median of the preceding days."""
    baseline_window = series.days_around(_LOCATION_KEYS, TIME, -baseline_days, -1)
    delta = col("rise")
    baseline = when(size("earlier") >= min_baseline_rises, array_median("earlier"))
    anomaly_type = when(delta < 0, "correction").when(
        delta > spike_factor * col("baseline"), "spike"
    )
    return (
        with_confirmed_delta(_load_location_totals(spark, sf_dir))
        .withColumn("earlier", collect_list(delta).over(baseline_window))
        .filter((delta < 0) | (delta >= min_spike))
        .select(*FACT_KEY, "rise", baseline.alias("baseline"))
        .withColumn("kind", anomaly_type)
        .filter("kind IS NOT NULL")
    )


def range_totals(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2020, 2, 20),
    end: date = date(2020, 4, 3),
) -> DataFrame:
    """Sum new cases, deaths and recoveries per location over the date range ``[start, end)``."""
    day = col(TIME)
    totals_with_lookback = _load_location_totals(spark, sf_dir).filter(
        (day >= start - series.ONE_DAY) & (day < end)
    )
    sum_exprs = [
        F.sum(daily).alias(f"new_{metric}") for metric, daily in zip(METRICS, DAILIES)
    ]
    in_range_df = with_daily_deltas(totals_with_lookback).filter(day >= start)
    return in_range_df.groupBy("loc_id").agg(count("*").alias("day_count"), *sum_exprs)


def metric_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily case growth rate, and death and recovery rates per confirmed case."""
    lag_columns = {"confirmed_total": "previous"}
    return series.with_previous_values(
        _load_location_totals(spark, sf_dir), _LOCATION_KEYS, TIME, lag_columns
    ).select(
        *FACT_KEY,
        try_divide(difference("confirmed_total", "previous"), "previous").alias(
            "growth_rate"
        ),
        try_divide("deaths_total", "confirmed_total").alias("death_rate"),
        try_divide("recovered_total", "confirmed_total").alias("recovery_rate"),
    )


def _load_location_totals(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "location_totals")
