"""Declarative row filters that can be defined in configuration."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyline.functions.values import all_of, quote_name

Facet = Mapping[str, object]


def filter_equal(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows that match all the given column values; ``None`` matches nulls."""
    return df.filter(
        all_of(_in_values(col(quote_name(c)), [v]) for c, v in values.items())
    )


def filter_regex(df: DataFrame, pattern: str, column: str | None = None) -> DataFrame:
    """Keep rows where ``column`` (the first column by default) contains a Java regex match."""
    return df.filter(
        col(quote_name(column or df.columns[0])).cast("string").rlike(pattern)
    )


def filter_facets(df: DataFrame, facets: Sequence[Facet]) -> DataFrame:
    """Keep rows that match every facet, or all rows if there are no facets.

    A facet specifies a ``column`` and a ``kind``, with that kind's options:

    * ``list``: one of ``values``, where ``None`` matches null;
    * ``range``: ``start <= value < end``, for numbers or times; both bounds are optional;
    * ``text``: contains ``text``, ignoring ASCII case unless ``match_case`` is set.

    List and range facets are plain comparisons, so they are pushed down to the file scan.
    """
    return df.filter(all_of(_facet_condition(**facet) for facet in facets))


def _facet_condition(kind: str, column: str, **options: object) -> Column:
    builders = {"list": _in_values, "range": _in_range, "text": _contains}
    if kind not in builders:
        raise ValueError(
            f"unknown kind of facet {kind!r}; choose from {sorted(builders)}"
        )
    return builders[kind](col(quote_name(column)), **options)


def _in_values(column: Column, values: Sequence[object]) -> Column:
    condition = column.isin([value for value in values if value is not None])
    return condition | column.isNull() if None in values else condition


def _in_range(column: Column, start: object = None, end: object = None) -> Column:
    condition = column.isNotNull()
    if start is not None:
        condition &= column >= start
    if end is not None:
        condition &= column < end
    return condition


def _contains(column: Column, text: str, match_case: bool = False) -> Column:
    return (
        column.contains(text) if match_case else column.rlike("(?i)" + re.escape(text))
    )
