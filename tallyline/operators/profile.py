"""Row counts and approximate distinct counts using fixed-size HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyline.functions.values import quote_name
from tallyline.operators.reshape import union_tagged
from tallyline.operators.series import days_around

# 2**14 registers: 16 KB per sketch at most, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_tagged(counts, "table_name")


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and approximate distinct count in one scan."""
    stats = []
    for name in df.columns:
        column = col(quote_name(name))
        stats.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(column.isNull()).alias("null_count"),
                hll_sketch_estimate(_sketch(column)).alias("distinct_estimate"),
            )
        )
    return df.agg(array(*stats).alias("described")).select(inline("described"))


def approx_rolling_distinct(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    value: str,
    periods: Mapping[str, int | None],
) -> DataFrame:
    """Compute ``row_count`` and approximate rolling distinct counts per key and day.

    ``periods`` maps each output column to its trailing window length in days, or to ``None`` for
    all time. Rows are scanned once to build daily sketches, which are merged over each window.
    """
    daily = df.groupBy(*keys, day).agg(
        count("*").alias("row_count"), _sketch(col(value)).alias("_sketch")
    )
    estimates = {}
    for name, days in periods.items():
        start = Window.unboundedPreceding if days is None else 1 - days
        merged = hll_union_agg("_sketch").over(days_around(keys, day, start, 0))
        estimates[name] = hll_sketch_estimate(merged)
    return daily.withColumns(estimates).drop("_sketch")


def _sketch(column: Column) -> Column:
    # Hash the values first: sketches support only a few types and ignore empty strings.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)
