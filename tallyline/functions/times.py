"""Time bucketing and report timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    lit,
    pmod,
    timestamp_micros,
    trim,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from tallyline.functions.values import ColumnOrName, as_column

# Buckets of every width are aligned to this Monday, so weeks run from Monday to Sunday.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)

# Maps the regex for each accepted timestamp format to its Spark datetime pattern.
TIME_FORMATS = {
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "yyyy-MM-dd'T'HH:mm:ss",
    r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "yyyy-MM-dd HH:mm:ss",
    r"\d\d?/\d\d?/(?!0000)\d{4}( \d\d?:\d\d)?": "M/d/yyyy[ H:mm]",
    r"\d\d?/\d\d?/\d\d( \d\d?:\d\d)?": "M/d/yy[ H:mm]",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def bucket_start(width_days: int, day: date) -> date:
    """Floor a Python date to the first day of its bucket, as ``day_bucket`` does for columns."""
    return day - timedelta(days=(day - BUCKET_ORIGIN.date()).days % width_days)


def time_bucket(
    width: timedelta, time: ColumnOrName, origin: datetime = BUCKET_ORIGIN
) -> Column:
    """Floor a timestamp to the start of its bucket. Times before ``origin`` also round down."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros - pmod(micros - to_microseconds(origin - _EPOCH), to_microseconds(width))
    )


def day_bucket(width_days: int, day: ColumnOrName) -> Column:
    """Floor a date to the first day of its bucket."""
    return date_sub(day, pmod(datediff(day, lit(BUCKET_ORIGIN.date())), width_days))


def bucket_window(width: timedelta, time: ColumnOrName) -> Column:
    """Build a tumbling window that aligns with ``time_bucket`` and supports watermarking."""
    offset = to_microseconds((BUCKET_ORIGIN - _EPOCH) % width)
    return window(
        time,
        f"{to_microseconds(width)} microseconds",
        startTime=f"{offset} microseconds",
    )


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    one_day = timedelta(days=1)
    epoch_days = unix_seconds(time_bucket(one_day, time)) / one_day.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def shift_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Add a fixed duration, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(time) + to_microseconds(interval))


def parse_timestamp(
    text: ColumnOrName, formats: dict[str, str] = TIME_FORMATS
) -> Column:
    """Parse a UTC timestamp in one of ``formats``, ignoring space padding. Return null if invalid.

    Two-digit years mean 20yy. A regex selects the format first, so each row is parsed at most once.
    """
    text = as_column(text)
    utc_text = concat(trim(text), lit("Z"))
    candidates = [
        when(
            text.rlike(rf"\A *(?:{regex}) *\z"),
            try_to_timestamp(utc_text, lit(pattern + "X")),
        )
        for regex, pattern in formats.items()
    ]
    return coalesce(*candidates)
