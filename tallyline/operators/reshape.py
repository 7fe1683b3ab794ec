"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, coalesce, col, floor, lit, when

from tallyline.functions.text import is_blank
from tallyline.functions.values import quote_name

_CELLS_PER_CHUNK = 32


def union_inputs(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def union_tagged(frames: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's label as ``tag_col``."""
    return union_inputs(
        [df.select(lit(label).alias(tag_col), "*") for label, df in frames.items()]
    )


def unpivot_wide(
    df: DataFrame,
    start: str,
    count: int = -1,
    key: str = "key",
    value: str = "value",
    ignore_blank: bool = True,
) -> DataFrame:
    """Unpivot ``count`` columns beginning at ``start``; -1 means through the last column.

    Each output row repeats the other columns, with the source column's name in ``key`` and its
    value in ``value``.
    """
    names = df.columns
    start_index = names.index(start)
    end_index = len(names) if count == -1 else start_index + count
    value_cols = [quote_name(name) for name in names[start_index:end_index]]
    id_cols = [quote_name(name) for name in names[:start_index] + names[end_index:]]
    long_df = df.unpivot(id_cols, value_cols, key, value)
    return (
        long_df.filter(~is_blank(col(value).cast("string")))
        if ignore_blank
        else long_df
    )


def pivot_long(
    df: DataFrame,
    id_cols: Sequence[str],
    key: str,
    value: str,
    columns: Mapping[object, str],
) -> DataFrame:
    """Pivot to wide format, with null for missing values; the inverse of ``unpivot_wide``.

    ``columns`` maps each value of ``key`` to its output column. Values are aggregated into chunks
    of adjacent columns, and the chunks into rows. A task therefore holds one hash entry per chunk,
    whereas ``GroupedData.pivot`` holds one per cell.
    """
    if not columns:
        return df.select(*id_cols).distinct()
    labels = list(columns)
    key_type = df.select(key).schema[0].dataType
    label_position = array_position(
        array(*[lit(label).cast(key_type) for label in labels]), col(key)
    )
    position = coalesce(
        label_position - 1, lit(labels.index(None) if None in columns else -1)
    )
    indexed = df.select(
        *id_cols, position.alias("_position"), col(value).alias("_cell")
    )

    chunk_id = floor(col("_position") / _CELLS_PER_CHUNK).alias("_strip")
    slot = col("_position") % _CELLS_PER_CHUNK
    cell_aggs = [F.max(when(slot == n, col("_cell"))) for n in range(_CELLS_PER_CHUNK)]
    chunks = indexed.groupBy(*id_cols, chunk_id).agg(
        array(*cell_aggs[: len(labels)]).alias("_cells")
    )

    cell_positions = [divmod(index, _CELLS_PER_CHUNK) for index in range(len(labels))]
    num_chunks = cell_positions[-1][0] + 1
    chunk_aggs = [
        F.max(when(col("_strip") == n, col("_cells"))) for n in range(num_chunks)
    ]
    wide_df = chunks.groupBy(*id_cols).agg(
        *[chunk_aggs[chunk][offset] for chunk, offset in cell_positions]
    )
    return wide_df.toDF(*id_cols, *columns.values())


def pivot_metrics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    columns: Mapping[str, str],
    require_all: bool = True,
) -> DataFrame:
    """Pivot metrics into columns, with one row per key.

    ``columns`` maps each label in the ``metric`` column to its output column. With
    ``require_all``, keys missing any metric are dropped, as in an inner join of the metrics. A
    single aggregation replaces those joins, and needs no shuffle if ``df`` is already
    partitioned by a subset of the keys.
    """
    aggregates = [
        F.max(when(col("metric") == metric, col(value))).alias(name)
        for metric, name in columns.items()
    ]
    wide_df = df.groupBy(*keys).agg(*aggregates)
    return wide_df.dropna(subset=list(columns.values())) if require_all else wide_df
