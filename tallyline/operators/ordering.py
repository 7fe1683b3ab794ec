"""Row numbers, running totals and lag/lead values for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyline.functions.text import is_blank
from tallyline.functions.values import ColumnOrName, literal_array, quote_name
from tallyline.operators.skew import Lookup, detect_skew
from tallyline.session import materialize

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROWS_PER_PARTITION = 2**33
# Bounds the size of the quantile sketch used to compute slice boundaries.
_MAX_SLICES = 20_000
_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


class GroupWindows:
    """Window functions over ordered rows, with one window partition per group."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def running_total(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, treating nulls as 0."""
        window = self._window.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(name, coalesce(F.sum(value).over(window), lit(0)))

    def neighbour(
        self, df: DataFrame, value: Column, name: str, after: bool
    ) -> DataFrame:
        """Add the lead of ``value`` if ``after``, otherwise its lag; null at the group boundary."""
        return df.withColumn(name, (lead if after else lag)(value).over(self._window))

    def number_and_next(
        self, df: DataFrame, number_col: str, value: Column, name: str
    ) -> DataFrame:
        """Add the 1-based row number within each group and the next row's ``value``."""
        row_number = F.row_number().over(self._window).cast("bigint")
        return df.withColumns(
            {number_col: row_number, name: lead(value).over(self._window)}
        )


class _SlicedGroupWindows(GroupWindows):
    """Window functions partitioned by slice, with a lookup to carry results between slices."""

    def __init__(self, order: Sequence[str]):
        super().__init__([_SLICE_COLUMN], order)
        self._position = struct(*order)
        self._slices = Window.partitionBy(f"{_SLICE_COLUMN}.group").orderBy(
            f"{_SLICE_COLUMN}.start"
        )

    def running_total(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        offset = F.sum(F.sum(value)).over(
            self._slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        joined = self._carry(df, offset).join(super().running_total(df, value, name))
        return joined.withColumn(
            name, col(name) + coalesce(_CARRY_COLUMN, lit(0))
        ).drop(_CARRY_COLUMN)

    def neighbour(
        self, df: DataFrame, value: Column, name: str, after: bool
    ) -> DataFrame:
        # Wrap in a struct to distinguish an adjacent row's null value from a slice boundary.
        wrapped = struct(value.alias("value"))
        offset_fn, boundary_agg = (lead, min_by) if after else (lag, max_by)
        boundary_value = offset_fn(boundary_agg(wrapped, self._position)).over(
            self._slices
        )
        joined = self._carry(df, boundary_value).join(
            super().neighbour(df, wrapped, name, after)
        )
        return joined.withColumn(name, coalesce(name, _CARRY_COLUMN)["value"]).drop(
            _CARRY_COLUMN
        )

    def number_and_next(
        self, df: DataFrame, number_col: str, value: Column, name: str
    ) -> DataFrame:
        df = materialize(df)
        wrapped = struct(value.alias("value"))
        window = self._slices.rowsBetween(Window.unboundedPreceding, 0)
        summary = struct(
            (F.sum(count("*")).over(window) - count("*")).alias("earlier"),
            lead(min_by(wrapped, self._position)).over(self._slices).alias("next"),
        )
        joined = self._carry(df, summary).join(
            super().number_and_next(df, number_col, wrapped, name)
        )
        adjusted_cols = {
            number_col: col(number_col) + col(f"{_CARRY_COLUMN}.earlier"),
            name: coalesce(name, f"{_CARRY_COLUMN}.next")["value"],
        }
        return joined.withColumns(adjusted_cols).drop(_CARRY_COLUMN)

    @staticmethod
    def _carry(df: DataFrame, carry_expr: Column) -> Lookup:
        return Lookup(
            df.groupBy(_SLICE_COLUMN).agg(carry_expr.alias(_CARRY_COLUMN)),
            [_SLICE_COLUMN],
        )


def apply_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, GroupWindows], DataFrame],
    ignore_copies: bool = False,
) -> DataFrame:
    """Apply ``transform(df, windows)`` to groups that may be too large for one task.

    Unskewed groups use a plain window. A skewed group is split into consecutive slices at
    quantiles of its last ``order`` column, which must be numeric and non-null; any preceding
    columns should have low cardinality, such as dates. If duplicates do not affect the result,
    set ``ignore_copies`` to deduplicate skewed groups, since identical rows always share a slice.
    """
    windows = GroupWindows(keys, order)
    skew = detect_skew(df, keys)
    if skew is None:
        return transform(df, windows)

    is_skewed = skew.pieces(keys) > 1
    skewed = df.filter(is_skewed)
    if ignore_copies:
        skewed = materialize(skewed.distinct())
    num_slices = min(skew.crowded_pieces, _MAX_SLICES)
    quantiles = skewed.approxQuantile(
        order[-1], [n / num_slices for n in range(1, num_slices)], 0.2 / num_slices
    )
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    binned = Bucketizer(
        splits=splits, inputCol=order[-1], outputCol=_SLICE_COLUMN
    ).transform(skewed)
    start = struct(*order[:-1], _SLICE_COLUMN).alias("start")
    sliced = binned.withColumn(
        _SLICE_COLUMN, struct(struct(*keys).alias("group"), start)
    )
    return transform(df.filter(~is_skewed), windows).unionByName(
        transform(sliced, _SlicedGroupWindows(order)).drop(_SLICE_COLUMN)
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, handling skewed groups."""
    return apply_over_groups(
        df, keys, order, lambda rows, windows: windows.running_total(rows, value, name)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the 1-based row number within each group, handling skewed groups."""
    return running_total(df, keys, order, lit(1), name)


def assign_ids(
    df: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Assign consecutive IDs starting at ``first``, in the given order.

    Rows are sorted in parallel and materialized. Only per-partition row counts are collected;
    they provide the offsets that convert partition-local positions into global ones.
    """
    helper_cols = {
        "_partition": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order).withColumns(helper_cols))
    sizes = dict(ordered.groupBy("_partition").count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=first
    )
    offset = get(literal_array(offsets, "bigint"), "_partition")
    return ordered.withColumn(name, offset + col("_row") % _ROWS_PER_PARTITION).drop(
        *helper_cols
    )


def group_records(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    partition_by: Sequence[str],
    name: str = "record_no",
) -> DataFrame:
    """Number multi-row records: a non-blank ``key`` starts a record and blank keys continue it.

    Numbering restarts for each ``partition_by`` group. Leading blank-key rows form record 0.
    """
    is_start = (~is_blank(col(quote_name(key)).cast("string"))).cast("int")
    return running_total(df, partition_by, order, is_start, name)


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, as SQL databases commonly do."""
    return df.orderBy(*[asc_nulls_last(column) for column in columns])


def limit_rows(df: DataFrame, limit: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows in the given order, or all rows if ``limit`` is -1."""
    return df if limit == -1 else sort_rows(df, order).limit(limit)


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1; -1 means no limit.

    Spark applies limits up to ``windowGroupLimitThreshold`` in every task before the shuffle, so
    large groups are safe. Larger limits fall back to ``number_rows``.
    """
    if limit < -1:
        raise ValueError(f"a limit is -1 or a number of rows, not {limit}")
    if limit == -1:
        return number_rows(df, keys, order, name)
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = number_rows(df, keys, order, name)
    else:
        window = Window.partitionBy(*keys).orderBy(*order)
        numbered = df.withColumn(name, F.row_number().over(window))
    return numbered.filter(col(name) <= limit)
