"""Time series operations on running totals.

All functions require rows to be unique by key and time. The length of a daily series is then
bounded by its date range regardless of table size, so one window per key is safe. These functions
and any downstream rollup share the same partitioning, so chaining them costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType

from tallyline.functions.times import (
    day_bucket,
    to_microseconds,
    shift_time,
    time_bucket,
    utc_date,
)
from tallyline.functions.values import difference

ONE_DAY = timedelta(days=1)


def is_date_column(df: DataFrame, time: str) -> bool:
    """Return whether a time column holds dates rather than timestamps."""
    return isinstance(df.schema[time].dataType, DateType)


def to_utc_date(df: DataFrame, time: str) -> Column:
    """Return the UTC date of a date or timestamp column."""
    return col(time) if is_date_column(df, time) else utc_date(time)


def bucket_of(df: DataFrame, time: str, width_days: int) -> Column:
    """Truncate a date or timestamp column to the start of its bucket, preserving its type."""
    if is_date_column(df, time):
        return day_bucket(width_days, time)
    return time_bucket(timedelta(days=width_days), time)


def shifted(df: DataFrame, time: str, step: timedelta) -> Column:
    """Shift a date or timestamp column by ``step``, preserving its type."""
    if not is_date_column(df, time):
        return shift_time(time, step)
    if step % ONE_DAY:
        raise ValueError(f"dates move by whole days, not by {step}")
    return date_add(time, step.days)


def daily_window(keys: Sequence[str], day: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``day``."""
    return Window.partitionBy(*keys).orderBy(day)


def days_around(keys: Sequence[str], day: str, first: int, last: int) -> WindowSpec:
    """Return a range window over day offsets ``first`` to ``last``; negative offsets look back."""
    return Window.partitionBy(*keys).orderBy(unix_date(day)).rangeBetween(first, last)


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, str],
    step: timedelta = ONE_DAY,
) -> DataFrame:
    """Add values from the row exactly ``step`` earlier, or null if the series has no such row.

    ``values`` maps each source column to its lagged output column. A timestamp series may be of
    any size: it is also partitioned by offset within the step, since only rows with the same
    offset can be exactly one step apart.
    """
    previous_time = shifted(df, time, -step)
    if is_date_column(df, time) and step != ONE_DAY:
        lag_window = days_around(keys, time, -step.days, -step.days)
        return df.withColumns(
            {name: F.first(c).over(lag_window) for c, name in values.items()}
        )
    offset = (
        []
        if is_date_column(df, time)
        else [pmod(unix_micros(time), to_microseconds(step))]
    )
    window = Window.partitionBy(*keys, *offset).orderBy(time)
    is_adjacent = lag(time).over(window) == previous_time
    return df.withColumns(
        {
            name: when(is_adjacent, lag(column).over(window))
            for column, name in values.items()
        }
    )


def derive_deltas(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    totals: Mapping[str, str],
    step: timedelta = ONE_DAY,
    on_gap: str = "reset",
) -> DataFrame:
    """Compute deltas from running totals; ``totals`` maps each total to its delta column.

    Negative deltas are kept. ``on_gap`` sets the behaviour when there is no row one step earlier:

    * ``reset``: use the full total as the delta;
    * ``null``: set the delta to null;
    * ``previous``: subtract the most recent earlier total, however old, or 0 on the first day.
    """
    if on_gap not in ("reset", "null", "previous"):
        raise ValueError(f"on_gap is 'reset', 'null' or 'previous', not {on_gap!r}")
    if on_gap != "previous":
        lagged = with_previous_values(df, keys, time, totals, step)
    elif is_date_column(df, time):
        window = daily_window(keys, time)
        lagged = df.withColumns(
            {name: lag(total).over(window) for total, name in totals.items()}
        )
    else:
        raise ValueError("on_gap='previous' needs a daily series")
    fallback = lit(None if on_gap == "null" else 0)
    return lagged.withColumns(
        {
            name: difference(total, coalesce(name, fallback))
            for total, name in totals.items()
        }
    )


def find_gaps(df: DataFrame, keys: Sequence[str], day: str, total: str) -> DataFrame:
    """Return one row per gap in a daily series, with the totals before and after it."""
    window = daily_window(keys, day)
    previous_day = lag(day).over(window)
    return df.select(
        *keys,
        date_add(previous_day, 1).alias("gap_start"),
        date_sub(day, 1).alias("gap_end"),
        (datediff(day, previous_day) - 1).alias("missing_days"),
        lag(total).over(window).alias("total_before"),
        col(total).alias("total_after"),
    ).filter("missing_days > 0")


def forward_fill_gaps(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Forward-fill missing days; ``source_date`` holds the date of the original row."""
    last_day = coalesce(date_sub(lead(day).over(daily_window(keys, day)), 1), day)
    spans = df.withColumns({"source_date": col(day), "_last_day": last_day})
    return spans.withColumn(day, explode(sequence(day, "_last_day"))).drop("_last_day")


def with_monotonic_totals(
    df: DataFrame, keys: Sequence[str], day: str, totals: Mapping[str, str]
) -> DataFrame:
    """Cap each total at the minimum of all later ones; ``totals`` maps it to its output column."""
    # Descending order makes this a running minimum; an unbounded following frame would be
    # recomputed for every row.
    descending = Window.partitionBy(*keys).orderBy(desc(day))
    window = descending.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {name: F.min(total).over(window) for total, name in totals.items()}
    )
