"""Aggregations by key and time bucket. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    unix_date,
    unix_micros,
)

from tallyline.functions.values import ColumnOrName, difference
from tallyline.operators.series import bucket_of, is_date_column

STATISTICS = ("running_total", "sum", "avg", "max", "min")


def get_latest_values(
    df: DataFrame, keys: Sequence[str], time: str, metrics: Sequence[str]
) -> DataFrame:
    """Return each key's latest metrics, even if null. Assumes rows are unique by key and time."""
    return df.groupBy(*keys).agg(
        *[max_by(metric, time).alias(metric) for metric in metrics]
    )


def get_first_last_values(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    time: str,
    metrics: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Return ``<metric>_first`` and ``<metric>_last`` from each key's earliest and latest rows.

    Null metrics are preserved. Also returns ``row_count``, ``first_time`` and ``last_time``.
    Ties on time go to the highest ``version``, so restated rows do not need to be deduplicated
    first.
    """
    negated_time = -(unix_date(time) if is_date_column(df, time) else unix_micros(time))
    aggregated = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.max(struct(negated_time, time, *version, *metrics)).alias("first"),
        F.max(struct(time, *version, *metrics)).alias("last"),
    )
    bounds = ("first", "last")
    return aggregated.select(
        "*",
        *[col(f"{bound}.{time}").alias(f"{bound}_time") for bound in bounds],
        *[
            col(f"{bound}.{name}").alias(f"{name}_{bound}")
            for name in metrics
            for bound in bounds
        ],
    ).drop(*bounds)


def bucket_change(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    metrics: Sequence[str],
    width_days: int,
    version: Sequence[str] = (),
) -> DataFrame:
    """Return each metric's first value, last value and their difference per key and bucket.

    The column suffixes are ``_yesterday``, ``_today`` and ``_change``. Changes between buckets
    are not captured; use ``series.derive_deltas`` for true day-to-day increments.
    """
    bucket = bucket_of(df, time, width_days).alias("bucket")
    columns = []
    for metric in metrics:
        first = col(f"{metric}_first")
        last = col(f"{metric}_last")
        columns += [
            first.alias(f"{metric}_yesterday"),
            last.alias(f"{metric}_today"),
            difference(last, first).alias(f"{metric}_change"),
        ]
    return get_first_last_values(df, [*keys, bucket], time, metrics, version).select(
        *keys, "bucket", *columns
    )


def bucket_stats(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    metrics: Mapping[str, tuple[str, str]],
    width_days: int,
) -> DataFrame:
    """Compute each metric's ``STATISTICS`` per key and bucket, as ``<metric>_<statistic>``.

    ``metrics`` maps each metric to its total and daily columns. ``running_total`` is the maximum
    total; the other statistics aggregate the daily values of the days present.
    """
    aggregates = []
    for metric, (total, daily) in metrics.items():
        exprs = (F.max(total), F.sum(daily), avg(daily), F.max(daily), F.min(daily))
        aggregates += [
            expr.alias(f"{metric}_{name}") for name, expr in zip(STATISTICS, exprs)
        ]
    return df.groupBy(*keys, bucket_of(df, time, width_days).alias("bucket")).agg(
        *aggregates
    )


def metric_statistics_exprs(metric: str) -> list[str]:
    """Return SQL expressions that select a metric's ``bucket_stats`` columns without the prefix."""
    return [f"{metric}_{name} AS {name}" for name in STATISTICS]


def stack_statistics(
    stats: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the result of ``bucket_stats`` to one row per ``metric``, key and bucket."""

    def build_metric_struct(metric: str) -> Column:
        statistics = map(F.expr, metric_statistics_exprs(metric))
        return struct(lit(metric).alias("metric"), *keys, "bucket", *statistics)

    return stats.select(inline(array(*map(build_metric_struct, metrics))))
