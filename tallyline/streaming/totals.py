"""Streaming jobs that update facts and rollups from incoming totals."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyline.model import METRICS, TIME, TOTALS
from tallyline.plans import schema
from tallyline.plans.facts import FACT_COLUMNS, store_facts
from tallyline.plans.revisions import find_affected_days, revise_facts
from tallyline.plans.rollups import (
    read_all_rollups,
    rebuild_metric_rollups,
    refresh_metric_rollups,
)
from tallyline.session import materialize
from tallyline.sinks.catalog import Store
from tallyline.sinks.loading import upsert
from tallyline.sources.tables import load_table
from tallyline.streaming.feeds import for_each_batch, replay, stream_rollup


def keep_facts(
    revisions: DataFrame, checkpoint: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of revisions into ``facts`` and recompute the subsequent increments."""
    return for_each_batch(
        revisions, partial(revise_facts, store=store), checkpoint, every
    )


def keep_rollups(
    revisions: DataFrame, checkpoint: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into ``facts`` and refresh the affected buckets of all six rollups.

    Affected buckets are derived from the batch, not from the rows it changed, so a retry still
    refreshes them if the job stopped between the two writes.
    """

    def merge_batch(batch: DataFrame) -> None:
        revise_facts(batch, store)
        refresh_metric_rollups(store.table(schema.FACTS), find_affected_days(batch))

    return for_each_batch(revisions, merge_batch, checkpoint, every)


def keep_weekly_peaks(
    totals: DataFrame,
    checkpoint: str,
    store: Store,
    every: str | None = None,
    watermark: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``weekly_peaks`` from append-only totals, without storing the totals."""
    timestamped = totals.withColumn(TIME, col(TIME).cast("timestamp"))
    peaks = [
        F.max(total).alias(f"{metric}_peak") for metric, total in zip(METRICS, TOTALS)
    ]
    aggregates = [count("*").alias("day_count"), *peaks]
    weekly_peaks = stream_rollup(
        timestamped, ["loc_id"], TIME, timedelta(weeks=1), aggregates, watermark
    )

    def upsert_batch(batch: DataFrame) -> None:
        upsert(materialize(batch), store.table(schema.WEEKLY_PEAKS))

    return for_each_batch(weekly_peaks, upsert_batch, checkpoint, every)


def stream_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after streaming new, late and revised totals."""
    store = Store.scratch(spark)
    facts = store_facts(load_table(spark, sf_dir, "location_totals"), store)
    revisions = load_table(spark, sf_dir, "total_revisions")
    replay(revisions, "received_at", partial(keep_facts, store=store))
    return facts.read().select(*FACT_COLUMNS)


def stream_revised_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all six rollups after streaming corrections, which may be arbitrarily late."""
    store = Store.scratch(spark)
    rebuild_metric_rollups(
        store_facts(load_table(spark, sf_dir, "location_totals"), store)
    )
    revisions = load_table(spark, sf_dir, "total_revisions")
    replay(revisions, "received_at", partial(keep_rollups, store=store))
    return read_all_rollups(store)


def stream_weekly_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream daily totals and return weekly maximums per location, including the partial week."""
    store = Store.scratch(spark)
    totals = load_table(spark, sf_dir, "location_totals")
    replay(totals, TIME, partial(keep_weekly_peaks, store=store))
    return store.table(schema.WEEKLY_PEAKS).read()
