"""Materialized time-bucket aggregates, refreshed incrementally to match a full rebuild."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count

from tallyline.functions.times import bucket_start
from tallyline.operators.key_filter import KeyBloomFilter
from tallyline.operators.series import ONE_DAY, bucket_of, to_utc_date
from tallyline.operators.skew import Lookup
from tallyline.sinks.catalog import Store, Table, TableSpec, chunk_start_date

_BUILT_PROPERTY = "tallyline.built"
_KEPT_FROM_PROPERTY = "tallyline.kept_from"


@dataclass(frozen=True)
class Rollup:
    """A table derived by applying ``aggregate`` to a chunked source table.

    It is keyed by a subset of the source columns plus ``bucket``, the start of a ``width_days``
    period. Each output row must depend only on source rows with the same key and period.
    """

    spec: TableSpec
    width_days: int
    aggregate: Callable[[DataFrame], DataFrame]


def replace_rollup(source_df: DataFrame, store: Store, rollup: Rollup) -> Table:
    """Rebuild a rollup from ``source_df``, the complete source data, and mark it as built."""
    target = store.table(rollup.spec)
    target.set_property(_BUILT_PROPERTY, None)
    target.replace(rollup.aggregate(source_df)).set_property(_BUILT_PROPERTY, "true")
    return target


def rebuild_rollup(source: Table, rollup: Rollup) -> Table:
    """Rebuild a rollup from the entire source table and return the rollup table."""
    return replace_rollup(source.read(), source.store, rollup)


def refresh_rollup(source: Table, rollup: Rollup, changed_df: DataFrame) -> Table:
    """Recompute only the buckets affected by ``changed_df`` and return the rollup table.

    ``changed_df`` holds the keys and times of inserted, updated or deleted source rows. It may be
    a superset of the actual changes, so a batch can be replayed after an interruption. A rollup
    with no completed build is rebuilt in full.

    Shuffle size scales with the affected buckets; other rows in their chunks are copied as is.
    """
    target = source.store.table(rollup.spec)
    if not target.get_property(_BUILT_PROPERTY):
        return rebuild_rollup(source, rollup)

    def with_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", bucket_of(df, source.spec.chunk_by, rollup.width_days)
        )

    keys = list(rollup.spec.keys)
    buckets_df = with_bucket(changed_df).select(keys).distinct()
    start_dates_agg = collect_set(to_utc_date(buckets_df, "bucket"))
    affected_keys = Lookup(buckets_df, keys, starts=start_dates_agg, count=count("*"))
    start_dates = list(map(date.fromisoformat, affected_keys.summary["starts"]))
    if start_dates:
        days = {
            start + timedelta(days=n)
            for start in start_dates
            for n in range(rollup.width_days)
        }
        source_df = with_bucket(source.read({chunk_start_date(day) for day in days}))
        chunks = {chunk_start_date(start) for start in start_dates}
        if affected_keys.is_small:
            output_df = rollup.aggregate(
                affected_keys.join(source_df, "left_semi").drop("bucket")
            )
            retained_df = affected_keys.join(target.read(chunks), "left_anti")
        else:
            bloom_filter = KeyBloomFilter(
                affected_keys.rows,
                rollup.spec.key_types,
                affected_keys.summary["count"],
            )
            recomputed_df = rollup.aggregate(
                bloom_filter.sift(source_df).candidates.drop("bucket")
            )
            candidates_df, retained_df = bloom_filter.sift(target.read(chunks))
            false_positives_df = candidates_df.join(
                affected_keys.rows, keys, "left_anti"
            )
            output_df = recomputed_df.join(
                affected_keys.rows, keys, "left_semi"
            ).unionByName(false_positives_df)
        target.replace_chunks(output_df, chunks, retained_df)
    return target


def drop_chunks_before(
    source: Table, cutoff: date, cascade: Sequence[Rollup] = ()
) -> None:
    """Drop chunks that fall entirely before ``cutoff`` and cascade to the given rollups.

    Retained source chunks are not rewritten. In each rollup, only the bucket spanning the retention
    boundary is recomputed; rollups that do not exist are skipped. The boundary is saved as a table
    property, and the last expired day's rows are archived in a separate table; see ``kept_from``.
    """
    retention_start = chunk_start_date(cutoff)
    if retention_start > (kept_from(source) or date.min):
        last_expired_day = retention_start - ONE_DAY
        archive = source.store.table(expired_days_spec(source.spec))
        archive.replace_chunks(
            source.read_between(last_expired_day, retention_start),
            [chunk_start_date(last_expired_day)],
        )
        source.set_property(_KEPT_FROM_PROPERTY, retention_start.isoformat())
        source.drop_chunks(
            chunk for chunk in source.chunks() if chunk < retention_start
        )
        archive.drop_chunks(archive.chunks() - {chunk_start_date(last_expired_day)})
    for rollup in cascade:
        if not source.store.existing([rollup.spec]):
            continue
        target = source.store.table(rollup.spec)
        boundary_bucket = bucket_start(rollup.width_days, retention_start)
        boundary_chunk = chunk_start_date(boundary_bucket)
        target.drop_chunks(chunk for chunk in target.chunks() if chunk < boundary_chunk)
        if boundary_chunk < retention_start and target.get_property(_BUILT_PROPERTY):
            retained_df = source.read_between(
                retention_start, boundary_bucket + timedelta(rollup.width_days)
            )
            target.replace_chunks(rollup.aggregate(retained_df), [boundary_chunk])


def kept_from(source: Table) -> date | None:
    """Return the first day retained by ``drop_chunks_before``.

    Returns ``None`` if no retention boundary is recorded or earlier data has been backfilled.
    """
    property_value = source.get_property(_KEPT_FROM_PROPERTY)
    day = date.fromisoformat(property_value) if property_value else None
    return day if day and all(chunk >= day for chunk in source.chunks()) else None


def expired_days_spec(source_spec: TableSpec) -> TableSpec:
    """Return the spec of the table that archives the day before ``kept_from``.

    That day is the baseline for computing the first retained day's increments.
    """
    return source_spec.like(f"{source_spec.name}_expired_days")
