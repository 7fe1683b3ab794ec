"""Skew detection and joins that stay balanced on skewed keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tallyline.functions.values import ColumnOrName, literal_array, quote_name
from tallyline.session import materialize_with_summary, unique_name

MAX_GROUP_ROWS_SETTING = "spark.tallyline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

_MIN_SHARDS = 256
_SHARDS_PER_PARTITION = 4
_SLOT_BYTES = 8
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return ``spark.tallyline.maxGroupRows``, the size up to which a group is never split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class SkewProfile:
    """The number of splits needed for the keys of each hash shard to fit in a task."""

    shard_pieces: Sequence[int]

    def pieces(self, keys: Sequence[ColumnOrName]) -> Column:
        """Return the number of splits for a row's key; 1 unless the key is skewed."""
        split_counts = literal_array(self.shard_pieces, "int")
        return get(split_counts, _shard_id(keys, len(self.shard_pieces)))

    @property
    def crowded_pieces(self) -> int:
        """The total number of splits across all skewed shards."""
        return sum(splits for splits in self.shard_pieces if splits > 1)


def detect_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile | None:
    """Detect keys with too many rows for one task; return ``None`` if there are none.

    Rows are counted per hash shard of the key, not per key. Counts are aggregated map-side, so
    the check shuffles very little and collects one number per shard. A key that is not flagged
    is no larger than ``get_max_group_rows`` or half an average shuffle partition.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(_MIN_SHARDS, _SHARDS_PER_PARTITION * num_partitions)
    sizes = dict(df.groupBy(_shard_id(keys, num_shards)).count().collect())
    limit = max(get_max_group_rows(spark), 2 * sum(sizes.values()) // num_shards)
    if all(size <= limit for size in sizes.values()):
        return None
    return SkewProfile(
        [math.ceil(sizes.get(shard, 1) / limit) for shard in range(num_shards)]
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with salting to spread the skewed keys of ``rows`` across tasks.

    Only rows of ``other`` with skewed keys are replicated. The salt is a hash of the row rather
    than a random number, so a retried task sends every row to the same partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched rows of the salted side")
    skew = detect_skew(rows, keys)
    if skew is None:
        return rows.join(other, list(keys), how)
    hashable_cols = [
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    ]
    salt = pmod(xxhash64(*map(quote_name, hashable_cols)), skew.pieces(keys)).cast(
        "int"
    )
    # Equal join keys only have the same hash if they have the same type.
    cast_keys = [
        col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys
    ]
    salts = explode(sequence(lit(0), skew.pieces(cast_keys) - 1))
    salt_col = unique_name("_salt")
    joined = rows.withColumn(salt_col, salt).join(
        other.withColumn(salt_col, salts), [*keys, salt_col], how
    )
    return joined.drop(salt_col)


class Lookup:
    """A lookup table with few rows per key, for joining to data whose keys may be skewed.

    The table is materialized, unless already ``stored``, and its size is measured. If it fits
    Spark's broadcast threshold it is broadcast to avoid a shuffle; otherwise each join is salted.
    Additional ``aggregates`` are computed in the same pass and exposed in ``summary``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        stored: bool = False,
        **aggregates: Column,
    ):
        aggregates["size"] = total_bytes(rows)
        if stored:
            exprs = [value.alias(name) for name, value in aggregates.items()]
            self.rows = rows
            self.summary = rows.agg(*exprs).first().asDict()
        else:
            self.rows, self.summary = materialize_with_summary(rows, **aggregates)
        self._keys = list(keys)
        self.is_small = fits_broadcast(rows.sparkSession, self.summary["size"])

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``rows`` on the left and the lookup on the right."""
        if self.is_small:
            return rows.join(broadcast(self.rows), self._keys, how)
        return salted_join(rows, self.rows, self._keys, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use ``Lookup``."""
    return Lookup(lookup, keys).join(rows, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group into one task, as a window would."""
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed size of ``df`` in bytes."""
    row_bytes = lit(_SLOT_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            text = col(quote_name(field.name)).cast("string")
            row_bytes += coalesce(octet_length(text), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a size from ``total_bytes`` is within Spark's broadcast threshold."""
    return size_bytes <= get_setting_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Read a session setting with a size value such as ``10m`` and return it in bytes."""
    size = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _shard_id(keys: Sequence[ColumnOrName], num_shards: int) -> Column:
    return pmod(xxhash64(*keys), num_shards).cast("int")
