"""General-purpose column expression helpers."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, shiftright, sort_array, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column, treating strings as column names like Spark's built-in functions."""
    return col(value) if isinstance(value, str) else value


def quote_name(name: str) -> str:
    """Quote a column name from a file header, which may contain dots, slashes or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM calls made by ``lit``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def difference(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Subtract two counts as bigint to avoid 32-bit overflow. Return null if either is null."""
    return as_column(current).cast("bigint") - as_column(previous)


def value_if(
    condition: Column, value: ColumnOrName, otherwise: object = None
) -> Column:
    """Return ``value`` if the condition is true, or ``otherwise`` if it is false or null."""
    return when(condition, as_column(value)).otherwise(otherwise)


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a numeric array, or null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
