"""Exact ranks and medians that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from tallyline.operators.ordering import first_rows, running_total
from tallyline.operators.skew import join_lookup
from tallyline.session import materialize


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], value: str, k: int
) -> DataFrame:
    """Return each group's rows with ``rank`` at most ``k`` by descending ``value``, including ties.

    ``share`` is the value divided by its group's sum, or null if the sum is 0. Ranks are computed
    on distinct values, so a tie of any size is one row until the final join. Keys and values
    must not be null.
    """
    df = materialize(df)
    frequencies = _count_frequencies(df, keys, value).withColumn(
        "_descending", -col(value)
    )
    top_values = first_rows(frequencies, keys, ["_descending"], k, "_place")
    window = (
        Window.partitionBy(*keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = 1 + coalesce(F.sum("_frequency").over(window), lit(0))
    ranks = top_values.select(*keys, value, rank.alias("rank")).filter(col("rank") <= k)
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    shares = ranks.join(sums, list(keys)).withColumn("share", try_divide(value, "_sum"))
    return join_lookup(df, shares.drop("_sum"), [*keys, value])


def group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's ``size`` and the exact ``median`` of a numeric column.

    The middle positions are found from the cumulative frequencies of each group's distinct values.
    Keys and values must not be null.
    """
    frequencies = materialize(_count_frequencies(df, keys, value))
    sizes = frequencies.groupBy(*keys).agg(F.sum("_frequency").alias("size"))
    cumulative = running_total(
        frequencies, keys, [value], col("_frequency"), "_through"
    )
    joined = join_lookup(cumulative, sizes, keys)
    middle_values = joined.filter(
        "2 * _through >= size AND 2 * (_through - _frequency) <= size"
    )
    return middle_values.groupBy(*keys, "size").agg(avg(value).alias("median"))


def _count_frequencies(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*keys, value).agg(count("*").alias("_frequency"))
