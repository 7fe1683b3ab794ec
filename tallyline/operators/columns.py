"""Column operations for DataFrames whose header-derived column names may contain any character."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tallyline.functions.geo import make_point, project_point
from tallyline.functions.text import empty_if_null, is_blank, parse_count
from tallyline.functions.times import parse_timestamp
from tallyline.functions.values import all_of, quote_name

Expression = Column | str


class ColumnError(ValueError):
    """Raised when an operation is incompatible with a DataFrame's columns."""


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quote_name, names))


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select columns by 1-based position, in the given order."""
    names = df.columns
    if not all(1 <= position <= len(names) for position in positions):
        raise ColumnError(
            f"positions must lie between 1 and {len(names)}: {list(positions)}"
        )
    return select_columns(df, [names[position - 1] for position in positions])


def move_column(df: DataFrame, name: str, index: int) -> DataFrame:
    """Move a column to a 0-based index."""
    names = [column for column in df.columns if column != name]
    names.insert(index, name)
    return select_columns(df, names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, allowing swaps. Raise ``ColumnError`` for unknown names."""
    _require_columns(df, mapping)
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Raise ``ColumnError`` for unknown names."""
    _require_columns(df, names)
    return select_columns(df, [name for name in df.columns if name not in names])


def add_column(
    df: DataFrame, name: str, expression: Expression, index: int | None = None
) -> DataFrame:
    """Add a column, given as a Column or SQL expression, at a 0-based index or at the end.

    Use Spark's ``try_`` functions in the expression to get null for rows that would fail.
    """
    if name in df.columns:
        raise ColumnError(f"column {name!r} exists already")
    result = df.withColumn(name, _as_expression(expression))
    return result if index is None else move_column(result, name, index)


def update_column(df: DataFrame, name: str, expression: Expression) -> DataFrame:
    """Recompute an existing column for every row."""
    _require_columns(df, [name])
    return df.withColumn(name, _as_expression(expression))


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with literal defaults. Nulls in existing columns are not filled."""
    existing = set(df.columns)
    missing = {
        name: lit(value) for name, value in defaults.items() if name not in existing
    }
    return df.withColumns(missing) if missing else df


def force_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace nulls with ``''`` in string columns so that they can be used in a key."""
    return df.withColumns({name: empty_if_null(quote_name(name)) for name in names})


def drop_empty_rows(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where all the named columns (all columns by default) are blank."""
    string_columns = [
        col(quote_name(name)).cast("string") for name in names or df.columns
    ]
    return df.filter(~all_of(map(is_blank, string_columns)))


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to ``types``, parsing ``int`` and ``timestamp`` in the report formats.

    Blank values become null. Unparseable values become null, or raise if ``strict`` is set.
    """
    parsers = {"int": parse_count, "timestamp": parse_timestamp}
    cast_exprs = {}
    for name, data_type in types.items():
        text = col(quote_name(name)).cast("string")
        value = (
            parsers[data_type](text)
            if data_type in parsers
            else text.try_cast(data_type)
        )
        if strict:
            error = raise_error(
                concat(lit(f"column {name} holds no {data_type}: "), text)
            )
            value = when(value.isNull() & ~is_blank(text), error).otherwise(value)
        cast_exprs[name] = value
    return df.withColumns(cast_exprs)


def compute_once(df: DataFrame, /, **expressions: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it. It cannot push a
    filter through a generator, so the values are emitted by a single-row generator instead.
    """
    row = struct(*[expression.alias(name) for name, expression in expressions.items()])
    passthrough_columns = [
        quote_name(name) for name in df.columns if name not in expressions
    ]
    return df.select(*passthrough_columns, inline(array(row)))


def project_points(
    df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Add ``x`` and ``y`` coordinates in SRID 2163 metres; null for rows without a point."""
    projected = compute_once(df, _point=project_point(make_point(longitude, latitude)))
    return projected.withColumns({"x": col("_point.x"), "y": col("_point.y")}).drop(
        "_point"
    )


def _as_expression(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    unknown = sorted(set(names) - set(df.columns))
    if unknown:
        raise ColumnError(f"no such columns: {unknown}; there are {df.columns}")
