"""Validate staged reports, upsert them into the series table, and compact the staging table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, when

from tallyline.functions.times import utc_date
from tallyline.model import METRICS, REPORT_VERSION, SERIES_KEY, TIME
from tallyline.operators.columns import force_not_null
from tallyline.operators.constraints import (
    ValidationResult,
    first_null_reason,
    require_no_violations,
    validate_required,
)
from tallyline.operators.profile import column_statistics
from tallyline.operators.skew import join_lookup
from tallyline.operators.versions import build_version_history
from tallyline.plans import schema
from tallyline.session import materialize
from tallyline.sinks.catalog import CHUNK, Store, Table
from tallyline.sinks.loading import count_files_per_chunk, compact_table, upsert
from tallyline.sinks.rollups import Rollup, refresh_rollup
from tallyline.sources.tables import load_table

_REQUIRED_COLUMNS = ("country_region", TIME)


def validate_reports(reports: DataFrame) -> ValidationResult:
    """Reject reports with a null country or time; fill null provinces in the rest with ``''``."""
    valid_df, rejected_df = validate_required(reports, _REQUIRED_COLUMNS)
    return ValidationResult(force_not_null(valid_df, ["province_state"]), rejected_df)


def load_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged reports in ``folder`` that have a complete series key."""
    return validate_reports(load_table(spark, folder, "daily_reports")).rows


def merge_reports(
    batch: DataFrame, store: Store, strict: bool = False, rollups: Sequence[Rollup] = ()
) -> Table:
    """Upsert a batch of staged reports, refresh ``rollups``, and return the series table.

    Reports with a null country or time are quarantined. With ``strict``, any violation from
    ``find_report_violations`` raises ``ConstraintError`` instead, before anything is written.
    """
    if strict:
        require_no_violations(find_report_violations(batch), "the batch of reports")
    reason = first_null_reason(_REQUIRED_COLUMNS)
    province = coalesce("province_state", when(reason.isNull(), ""))
    flagged_df = batch.withColumns({"reason": reason, "province_state": province})
    series_table = store.table(schema.SERIES)
    changes = upsert(
        flagged_df, series_table, REPORT_VERSION, store.table(schema.REJECTED_REPORTS)
    )
    for rollup in rollups:
        refresh_rollup(series_table, rollup, changes.rows)
    return series_table


def find_report_violations(reports: DataFrame) -> DataFrame:
    """Return one row per report and violated series table constraint (``rule``).

    For ``key_clash``, ``occurrences`` is the number of reports in the same file with the same key.
    For ``country_null``, ``time_null`` and ``redelivered``, it is the number of copies of the report.
    """
    key_columns = ["file_date", *SERIES_KEY]
    normalized_df = force_not_null(reports, ["province_state"])
    distinct_df = materialize(
        normalized_df.groupBy("report_id", *key_columns).agg(count("*").alias("copies"))
    )
    key_counts = (
        distinct_df.dropna().groupBy(*key_columns).agg(count("*").alias("key_clash"))
    )
    copies = col("copies")
    rules = [
        when(col("country_region").isNull(), copies).alias("country_null"),
        when(col(TIME).isNull(), copies).alias("time_null"),
        when(copies > 1, copies).alias("redelivered"),
        "key_clash",
    ]
    return (
        join_lookup(
            distinct_df, key_counts.filter("key_clash > 1"), key_columns, "left"
        )
        .unpivot(["report_id", "file_date"], rules, "rule", "occurrences")
        .filter("occurrences IS NOT NULL")
        .select("report_id", "rule", "file_date", "occurrences")
    )


def check_report_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staged reports that violate the series table's not-null or unique key constraints."""
    return find_report_violations(load_table(spark, sf_dir, "daily_reports"))


def upsert_reports(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    second_batch_from: datetime = datetime(2020, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Upsert the staged reports in two batches split by arrival time, and return the series."""
    reports = load_table(spark, sf_dir, "daily_reports")
    store = store or Store.scratch(spark)
    in_first_batch = col("arrived_at") < second_batch_from
    merge_reports(reports.filter(in_first_batch), store)
    return merge_reports(reports.filter(~in_first_batch), store).read()


def daily_change_view(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Write and return the first count, last count and delta per place and two-day bucket."""
    rollup_df = schema.DAILY_CHANGE.aggregate(
        load_reports(spark, sf_dir), version=REPORT_VERSION
    )
    return (
        (store or Store.scratch(spark))
        .table(schema.DAILY_CHANGE.spec)
        .replace(rollup_df)
        .read()
    )


def report_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each key's version history (SCD Type 2), with validity ranges based on file date.

    This includes the superseded versions that an upsert overwrites.
    """
    return build_version_history(
        load_reports(spark, sf_dir), SERIES_KEY, REPORT_VERSION, METRICS
    )


def approx_column_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each column of the staged reports."""
    return column_statistics(load_table(spark, sf_dir, "daily_reports"))


def compact_staged_reports(staging_table: Table) -> DataFrame:
    """Compact the staged reports table and return row checksums and file counts per chunk."""
    file_counts_before = count_files_per_chunk(staging_table, "files_before")
    compact_table(staging_table)
    chunk_stats = (
        staging_table.scan()
        .groupBy(CHUNK)
        .agg(
            count("*").alias("row_count"),
            count_distinct("report_id").alias("report_count"),
            count_if(col(TIME).isNull()).alias("null_times"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
            F.sum("confirmed").alias("confirmed_checksum"),
        )
    )
    return chunk_stats.join(file_counts_before, CHUNK).join(
        count_files_per_chunk(staging_table, "files_after"), CHUNK
    )


def compact_report_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the reports in files by arrival day, then compact each week into a few sorted files."""
    reports = load_table(spark, sf_dir, "daily_reports")
    staging_table = Store.scratch(spark).table(schema.STAGED_REPORTS)
    arrivals = reports.withColumn("arrival_day", utc_date("arrived_at"))
    num_days = arrivals.select("arrival_day").distinct().count()
    num_partitions = max(num_days, spark.sparkContext.defaultParallelism)
    staging_table.append(
        arrivals.repartitionByRange(num_partitions, "arrival_day", "report_id"),
        rebalance=False,
    )
    return compact_staged_reports(staging_table)
