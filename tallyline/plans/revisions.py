"""Apply late-arriving corrections and additions to the facts, their daily deltas and rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_add,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from tallyline.model import DAILIES, FACT_KEY, TIME, TOTALS
from tallyline.operators.buckets import STATISTICS
from tallyline.operators.constraints import ValidationResult, validate_required
from tallyline.operators.key_filter import KeyBloomFilter
from tallyline.operators.series import ONE_DAY
from tallyline.operators.skew import Lookup
from tallyline.plans import schema
from tallyline.plans.facts import FACT_COLUMNS, store_facts, with_daily_deltas
from tallyline.plans.rollups import select_metric_rollup
from tallyline.session import materialize, run_concurrently
from tallyline.sinks.catalog import Store, Table
from tallyline.sinks.loading import append_new, upsert
from tallyline.sinks.rollups import (
    drop_chunks_before,
    kept_from,
    rebuild_rollup,
    refresh_rollup,
)
from tallyline.sources.tables import load_table


def validate_revisions(
    revisions: DataFrame, retention_start: date | None = None
) -> ValidationResult:
    """Reject revisions that have a null key or total, or are dated before ``retention_start``."""
    valid_rows, rejected = validate_required(revisions, [*FACT_KEY, *TOTALS])
    if retention_start is None:
        return ValidationResult(valid_rows, rejected)
    expired = valid_rows.filter(col(TIME) < retention_start).withColumn(
        "reason", lit("expired")
    )
    return ValidationResult(
        valid_rows.filter(col(TIME) >= retention_start), rejected.unionByName(expired)
    )


def find_affected_days(revisions: DataFrame) -> DataFrame:
    """Return the location-days whose daily deltas may change: each revised day and the next."""
    days = explode(array(TIME, date_add(TIME, 1))).alias(TIME)
    return validate_revisions(revisions).rows.select("loc_id", days)


def revise_facts(revisions: DataFrame, store: Store) -> DataFrame:
    """Upsert revisions into the fact table and return the facts that changed.

    ``change`` is ``inserted``, ``revised``, or ``knock_on`` if only daily deltas changed. Each
    fact stores its revision ID, so feeds can arrive out of order and replaying one writes nothing.
    Only chunks affected by a new revision are rewritten, and expired days are never restored.
    """
    facts = store.table(schema.FACTS)
    retention_start = kept_from(facts)
    valid_rows, rejected = validate_revisions(revisions, retention_start)

    def upsert_facts() -> DataFrame:
        updates = materialize(_compute_fact_updates(valid_rows, facts, retention_start))
        upsert(updates, facts)
        return updates

    updates, _ = run_concurrently(
        store.spark,
        upsert_facts,
        lambda: append_new(rejected, store.table(schema.REJECTED_REVISIONS)),
    )
    return updates.filter("change IS NOT NULL").select(*FACT_COLUMNS, "change")


def append_missing_days(revisions: DataFrame, store: Store) -> Table:
    """Append location-days missing from the fact table, via a staging table.

    Existing rows are unchanged, and new rows get the table's default values for their daily deltas.
    """
    staging = store.table(schema.FACTS_STAGING)
    facts = store.table(schema.FACTS)
    valid_rows, rejected = validate_revisions(revisions, kept_from(facts))
    run_concurrently(
        store.spark,
        lambda: staging.replace(valid_rows),
        lambda: append_new(rejected, store.table(schema.REJECTED_REVISIONS)),
    )
    append_new(staging.read(), facts, order=["revision_id"])
    return facts


def apply_total_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the facts, apply the revision feed, and return the facts that changed."""
    store = Store.scratch(spark)
    store_facts(load_table(spark, sf_dir, "location_totals"), store)
    return revise_facts(load_table(spark, sf_dir, "total_revisions"), store)


def revise_after_expiry(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = date(2020, 3, 5),
    store: Store | None = None,
) -> DataFrame:
    """Store the facts, expire weeks before ``cutoff``, apply revisions, and return retained facts.

    The result is the same as applying the revisions first: expired days are not restored, and the
    first retained day's deltas are still computed from the previous day.
    """
    store = store or Store.scratch(spark)
    facts = store_facts(load_table(spark, sf_dir, "location_totals"), store)
    drop_chunks_before(facts, cutoff, cascade=list(schema.METRIC_ROLLUPS.values()))
    revise_facts(load_table(spark, sf_dir, "total_revisions"), store)
    return facts.read().select(*FACT_COLUMNS)


def append_new_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store totals without computing deltas, append the feed's new days, and flag appended rows."""
    store = Store.scratch(spark)
    store.table(schema.FACTS).replace(load_table(spark, sf_dir, "location_totals"))
    facts = append_missing_days(load_table(spark, sf_dir, "total_revisions"), store)
    return facts.read().select(
        *FACT_COLUMNS, col("revision_id").isNotNull().alias("appended")
    )


def refresh_touched_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the weekly confirmed rollup after revisions, labelling rows new, changed or same."""
    store = Store.scratch(spark)
    weekly_spec = schema.METRIC_ROLLUPS["weekly"]
    facts = store_facts(load_table(spark, sf_dir, "location_totals"), store)
    statistics = struct(*STATISTICS)
    initial_rollup = select_metric_rollup(
        rebuild_rollup(facts, weekly_spec).read(), "confirmed"
    )
    snapshot = materialize(
        initial_rollup.select("loc_id", "bucket", statistics.alias("before"))
    )

    revisions = load_table(spark, sf_dir, "total_revisions")
    revise_facts(revisions, store)
    refreshed = refresh_rollup(facts, weekly_spec, find_affected_days(revisions))
    joined = select_metric_rollup(refreshed.read(), "confirmed").join(
        snapshot, ["loc_id", "bucket"], "left"
    )
    state = (
        when(col("before").isNull(), "new")
        .when(col("before") != statistics, "changed")
        .otherwise("same")
    )
    return joined.withColumn("state", state).drop("before")


def _compute_fact_updates(
    revisions: DataFrame, facts: Table, retention_start: date | None
) -> DataFrame:
    """Compute the facts to upsert, using only each revised day and its two adjacent days."""
    exploded = revisions.withColumn("offset", explode(lit([-1, 0, 1])))
    revision = when(col("offset") == 0, struct("revision_id", *TOTALS))
    candidate_days = exploded.groupBy(
        "loc_id", date_add(TIME, "offset").alias(TIME)
    ).agg(
        F.max(revision).alias("revision"), F.max(col("offset") >= 0).alias("affected")
    )
    chunks = collect_set(facts.chunk_column(candidate_days))
    lookup = Lookup(candidate_days, FACT_KEY, chunks=chunks, count=count("*"))
    existing = facts.read(map(date.fromisoformat, lookup.summary["chunks"]))
    if retention_start:
        expired = facts.store.table(schema.EXPIRED_FACTS)
        existing = existing.union(
            expired.read_between(retention_start - ONE_DAY, retention_start)
        )
    existing = existing.select(
        *FACT_KEY,
        struct("revision_id", *TOTALS).alias("stored"),
        struct(*DAILIES).alias("stored_dailies"),
    )
    if lookup.is_small:
        existing = lookup.join(existing, "left_semi")
    else:
        bloom_filter = KeyBloomFilter(
            lookup.rows, facts.spec.key_types, lookup.summary["count"]
        )
        existing = bloom_filter.sift(existing).candidates
    latest = (
        lookup.rows.join(existing, list(FACT_KEY), "left")
        .withColumn("newest", greatest("revision", "stored"))
        .filter("newest IS NOT NULL")
        .select("*", "newest.*")
    )
    change_type = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored").dropFields("revision_id") != struct(*TOTALS), "revised")
        .when(col("stored_dailies") != struct(*DAILIES), "knock_on")
    )
    return (
        with_daily_deltas(latest)
        .withColumn("change", change_type)
        .filter("affected AND (change IS NOT NULL OR newest != stored)")
        .select(*FACT_COLUMNS, "revision_id", "change")
    )
