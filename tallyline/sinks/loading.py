"""Load strategies for catalog tables. Each is safe to retry after an interruption."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)

from tallyline.folders import FolderSize, get_folder_size
from tallyline.functions.values import all_of
from tallyline.operators.constraints import check_constraints, require_no_violations
from tallyline.operators.key_filter import KeyBloomFilter
from tallyline.operators.reshape import union_tagged
from tallyline.operators.skew import fits_broadcast, get_setting_bytes, total_bytes
from tallyline.operators.versions import get_latest_versions
from tallyline.session import materialize, materialize_with_summary, run_concurrently
from tallyline.sinks.catalog import CHUNK, Table, chunk_start_date

_COMPACTED_PROPERTY = "tallyline.compacted"
_INCOMING = "_incoming"


class UpsertResult(NamedTuple):
    """The ``chunks`` rewritten by an upsert and a superset of the ``rows`` it changed."""

    chunks: set[date]
    rows: DataFrame


def replace_table(df: DataFrame, target: Table) -> Table:
    """Replace a table's rows with ``df``, enforcing its key and required-column constraints.

    The staged data is validated before it is published. On ``ConstraintError`` the table is
    left unchanged.
    """
    spec = target.spec
    load_path = target.write_load(df)
    if spec.keys or spec.required:
        violations = check_constraints(
            target.read_load(load_path), spec.keys, spec.required
        )
        require_no_violations(violations, target.name)
    target.publish(load_path, instead_of=target.chunks())
    return target


def upsert(
    batch: DataFrame,
    target: Table,
    order: Sequence[str] = (),
    quarantine: Table | None = None,
) -> UpsertResult:
    """Insert rows with new keys and overwrite all columns of matching rows, even with nulls.

    The latest row per key by ``order`` is kept, with ties going to the batch, so late or replayed
    rows cannot overwrite newer ones. If ``quarantine`` is given, rows with a non-null ``reason``
    are routed there. The batch is read twice: once to collect statistics and rejected rows, and
    once to merge.

    The ``chunk_by`` column must be part of the key, so that only affected chunks are read and
    rewritten. If the batch's keys take up fewer bytes than those chunks, they are broadcast and no
    existing rows are shuffled. If they are still too large to broadcast, only existing rows that
    pass a Bloom filter on the keys are shuffled.
    """
    spec = target.spec
    if spec.chunk_by and spec.chunk_by not in spec.keys:
        raise ValueError(f"a key of {target.name} could move between chunks")
    batch = batch if quarantine else target.conform(batch)
    if not spec.chunk_by and not quarantine:
        return UpsertResult(
            set(), _merge_batch(batch, target, order, set(), key_bytes=0)
        )
    is_valid = col("reason").isNull() if quarantine else lit(True)
    rejected_df, summary = materialize_with_summary(
        batch,
        only=~is_valid,
        chunks=collect_set(when(is_valid, target.chunk_column(batch))),
        key_bytes=total_bytes(batch.select(*spec.keys, *order)),
        good=count_if(is_valid),
        rejected=count_if(~is_valid),
    )
    chunks = set(map(date.fromisoformat, summary["chunks"]))
    valid_df = target.conform(batch.filter(is_valid))

    def merge_valid_rows() -> DataFrame:
        if not summary["good"]:
            return valid_df
        return _merge_batch(valid_df, target, order, chunks, summary["key_bytes"])

    def quarantine_rejected_rows() -> None:
        if summary["rejected"]:
            append_new(rejected_df, quarantine)

    changed_df, _ = run_concurrently(
        target.spark, merge_valid_rows, quarantine_rejected_rows
    )
    return UpsertResult(chunks, changed_df)


def append_new(batch: DataFrame, target: Table, order: Sequence[str] = ()) -> None:
    """Append the latest row by ``order`` for each key that is not already in the table.

    The batch is read once. The table scan is limited to the key columns of the affected chunks.
    """
    keys = list(target.spec.keys)
    latest_df = get_latest_versions(target.conform(batch), keys, order)
    chunks_agg = collect_set(target.chunk_column(latest_df))
    latest_df, summary = materialize_with_summary(
        latest_df, chunks=chunks_agg, rows=F.count("*")
    )
    if summary["rows"]:
        chunks = (
            map(date.fromisoformat, summary["chunks"]) if target.spec.chunk_by else None
        )
        target.append(latest_df.join(target.read(chunks), keys, "left_anti"))


def replace_days(df: DataFrame, target: Table, days: Collection[date]) -> None:
    """Replace the rows for ``days`` with ``df``. The table must be chunked by a date column."""
    chunks = {chunk_start_date(day) for day in days}
    retained_df = target.read(chunks).filter(~col(target.spec.chunk_by).isin(*days))
    target.replace_chunks(df, chunks, kept=retained_df)


def compact_table(
    target: Table,
    chunks: Collection[date] | None = None,
    column_statistics: bool = True,
) -> None:
    """Compact chunks (default: all) into sorted files with disjoint ranges and compute statistics.

    The target file size is ``spark.sql.files.maxPartitionBytes``, but a chunk's file count never
    increases. A chunk is skipped only if it has at most one file (files are always written sorted)
    or is unchanged since its last compaction.
    """
    partitions = (
        (target.chunks() if chunks is None else chunks)
        if target.spec.chunk_by
        else [None]
    )
    properties = target.properties()
    target_file_bytes = get_setting_bytes(
        target.spark, "spark.sql.files.maxPartitionBytes"
    )
    file_counts = {}
    for chunk in partitions:
        state, size = _get_chunk_state(target, chunk)
        if size.files > 1 and properties.get(f"{_COMPACTED_PROPERTY}.{chunk}") != state:
            file_counts[chunk] = min(
                size.files, math.ceil(size.bytes / target_file_bytes)
            )
    if file_counts:
        target.publish(
            target.write_as_partitioned(_range_partition_chunks(target, file_counts))
        )
        states = {
            f"{_COMPACTED_PROPERTY}.{chunk}": _get_chunk_state(target, chunk)[0]
            for chunk in file_counts
        }
        target.set_properties(states)
    target.analyze(column_statistics)


def count_files_per_chunk(target: Table, count_col: str = "files") -> DataFrame:
    """Return the current number of data files in each ``chunk``."""
    counts = [
        (c, get_folder_size(target.spark, target.location(c)).files)
        for c in target.chunks()
    ]
    chunks = pa.array([chunk for chunk, _ in counts], pa.date32())
    file_counts = pa.array([count for _, count in counts], pa.int64())
    return target.spark.createDataFrame(
        pa.table({CHUNK: chunks, count_col: file_counts})
    )


def _merge_batch(
    batch: DataFrame,
    target: Table,
    order: Sequence[str],
    chunks: set[date],
    key_bytes: int,
) -> DataFrame:
    """Merge and publish a batch, choosing a strategy based on ``key_bytes``.

    Returns the batch (possibly deduplicated) if it was checkpointed, otherwise all rewritten rows.
    """
    keys = list(target.spec.keys)
    chunks_to_read = chunks if target.spec.chunk_by else None
    existing_df = target.read(chunks_to_read)
    overlapping_chunks = chunks & target.chunks()
    if not _chunks_exceed_size(target, overlapping_chunks, key_bytes):
        target.publish(
            target.write_load(_merge_latest_by_key(batch, existing_df, keys, order))
        )
        return target.read(chunks_to_read)
    if fits_broadcast(target.spark, key_bytes):
        latest_df = materialize(get_latest_versions(batch, keys, order))
        target.publish(
            target.write_load(
                *_resolve_conflicts_by_broadcast(latest_df, existing_df, keys, order)
            )
        )
        return latest_df
    batch, summary = materialize_with_summary(batch, count=F.count("*"))
    candidates_df, retained_df = KeyBloomFilter(
        batch, target.spec.key_types, summary["count"]
    ).sift(existing_df)
    target.publish(
        target.write_load(
            _merge_latest_by_key(batch, candidates_df, keys, order), retained_df
        )
    )
    return batch


def _merge_latest_by_key(
    batch: DataFrame, existing_df: DataFrame, keys: list[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, preferring the batch on ties."""
    combined_df = union_tagged({False: existing_df, True: batch}, _INCOMING)
    return get_latest_versions(combined_df, keys, [*order, _INCOMING])


def _chunks_exceed_size(
    target: Table, chunks: Collection[date], threshold_bytes: int
) -> bool:
    """Return whether the total file size of ``chunks`` exceeds ``threshold_bytes``."""
    sizes = (
        get_folder_size(target.spark, target.location(chunk)).bytes for chunk in chunks
    )
    return any(total > threshold_bytes for total in accumulate(sizes))


def _resolve_conflicts_by_broadcast(
    batch: DataFrame, existing_df: DataFrame, keys: list[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the batch rows that have no newer existing version, and the existing rows to retain.

    Both broadcasts are bounded by the batch's keys and versions, whose size was already checked.
    """
    version = struct(lit(0), *order)
    incoming_df = broadcast(
        batch.select(struct(*keys).alias("_key"), version.alias(_INCOMING))
    )
    keys_match = all_of(col(key) == col("_key")[key] for key in keys)
    retained_df = existing_df.join(
        incoming_df, keys_match & (version <= col(_INCOMING)), "left_anti"
    )
    if order:
        newer_df = existing_df.join(
            incoming_df, keys_match & (version > col(_INCOMING)), "left_semi"
        )
        batch = batch.join(broadcast(newer_df.select(keys)), keys, "left_anti")
    return batch, retained_df


def _get_chunk_state(target: Table, chunk: date | None) -> tuple[str, FolderSize]:
    """Return a fingerprint that changes on every write to a chunk, and its data files' size."""
    location = target.location(chunk)
    size = get_folder_size(target.spark, location)
    # Exclude the _SUCCESS marker from an unpartitioned table's file count.
    return f"{location} {size.files}", size._replace(files=size.files - (chunk is None))


def _range_partition_chunks(
    target: Table, file_counts: Mapping[date | None, int]
) -> DataFrame:
    """Range-partition each chunk by the table's sort order, with one partition per output file."""
    df = target.scan()
    sort_cols = target.spec.sort_by or target.spec.keys

    def repartition_chunk(chunk_df: DataFrame, count: int) -> DataFrame:
        return (
            chunk_df.repartitionByRange(count, *sort_cols)
            if sort_cols
            else chunk_df.repartition(count)
        )

    if not target.spec.chunk_by:
        return repartition_chunk(df, file_counts[None])
    chunk_col = col(CHUNK)
    chunk_dfs = [
        repartition_chunk(df.filter(chunk_col == day), n)
        for day, n in file_counts.items()
        if n > 1
    ]
    if single_file_chunks := [day for day, count in file_counts.items() if count == 1]:
        chunk_dfs.append(
            df.filter(chunk_col.isin(single_file_chunks)).repartition(CHUNK)
        )
    return reduce(DataFrame.union, chunk_dfs)
