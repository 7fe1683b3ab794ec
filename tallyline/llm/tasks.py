"""Helpers for running NumPy code over DataFrame partitions in bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm.arrays import chunks

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22
_SLICE_BYTES = 1 << 19
_ROW_BYTES = 64
_CHUNK_LENGTH = 1 << 14
_FAN_IN = 64
_CHUNK_SCHEMA = "share bigint, piece int, numbers array<double>"


def text_column(name: str) -> Column:
    """Return the column as ``text``, with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias("text")


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It returns output columns with any number of rows.

    A slice holds up to 512 KiB of the ``text`` column or a single longer text, so task memory
    scales with the longest text rather than the partition size. For the same reason, this sets a
    small Arrow batch size on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            for row_slice in chunks(row_sizes, _SLICE_BYTES):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` computes from it, declared in ``columns_ddl``."""
    schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(columns_ddl).fields
    )

    def transform_batch(batch: pa.RecordBatch) -> list:
        return [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_slices(df, transform_batch, schema)


def sum_over_shards(
    df: DataFrame, num_shards: int, func: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each shard of ``df`` and sum the resulting equal-length vectors.

    The ``share`` column holds the zero-based shard ID; the caller must keep each shard small enough
    for one task. Vectors are summed chunk by chunk using tree aggregation in a deterministic order,
    and only the total is collected. Empty input returns an empty array.
    """

    def compute_partial_sums(shard: pa.Table) -> pa.Table:
        vector = func(shard).ravel().astype(np.float64)
        offsets = np.append(np.arange(0, len(vector), _CHUNK_LENGTH), len(vector))
        chunk_ids = np.arange(len(offsets) - 1, dtype=np.int32)
        shard_ids = np.full(len(chunk_ids), shard["share"][0].as_py())
        return pa.table(
            {
                "share": shard_ids,
                "piece": chunk_ids,
                "numbers": to_list_array(vector, offsets),
            }
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = to_matrix(partials.sort_by("share")["numbers"]).sum(axis=0)
        first_row = partials[:1]
        return pa.table(
            {"share": first_row["up"], "piece": first_row["piece"], "numbers": [total]}
        )

    sums = df.groupBy("share").applyInArrow(compute_partial_sums, _CHUNK_SCHEMA)
    while num_shards > 1:
        with_parent = sums.withColumn("up", floor(col("share") / _FAN_IN))
        sums = with_parent.groupBy("up", "piece").applyInArrow(
            merge_partial_sums, _CHUNK_SCHEMA
        )
        num_shards = math.ceil(num_shards / _FAN_IN)
    return pc.list_flatten(sums.toArrow().sort_by("piece")["numbers"]).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
