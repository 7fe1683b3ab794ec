"""Three-day and weekly rollups of each metric per location."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.model import METRICS, PLACE
from tallyline.operators.buckets import stack_statistics, metric_statistics_exprs
from tallyline.operators.columns import move_column
from tallyline.operators.filters import filter_equal
from tallyline.operators.joins import join_dimension
from tallyline.operators.ordering import sort_rows
from tallyline.operators.reshape import union_tagged
from tallyline.plans.facts import store_facts, with_daily_deltas
from tallyline.plans.schema import METRIC_ROLLUPS
from tallyline.session import run_concurrently
from tallyline.sinks.catalog import Store, Table
from tallyline.sinks.rollups import drop_chunks_before, refresh_rollup, replace_rollup
from tallyline.sources.tables import load_table


def select_metric_rollup(rollup_df: DataFrame, metric: str) -> DataFrame:
    """Select one metric's statistics from a combined rollup, pruning the other metrics' columns."""
    return rollup_df.selectExpr("loc_id", "bucket", *metric_statistics_exprs(metric))


def build_named_rollups(facts: DataFrame) -> dict[str, DataFrame]:
    """Aggregate the facts into rollups, keyed by their table or view name in a store.

    The result has six single-metric rollups, ``confirmed_3days`` through ``recovered_weekly``,
    plus ``rollup_3days`` and ``rollup_weekly``, which hold all metrics in wide format.
    """
    rollups_by_name = {}
    for period, rollup in METRIC_ROLLUPS.items():
        rollups_by_name[rollup.spec.name] = rollup_df = rollup.aggregate(facts)
        rollups_by_name |= {
            f"{metric}_{period}": select_metric_rollup(rollup_df, metric)
            for metric in METRICS
        }
    return rollups_by_name


def store_rollup(facts: DataFrame, store: Store, period: str) -> Table:
    """Overwrite the rollup table for a period and register its ``<metric>_<period>`` SQL views."""
    return _create_metric_views(
        replace_rollup(facts, store, METRIC_ROLLUPS[period]), period
    )


def rebuild_metric_rollups(facts: Table) -> None:
    """Fully rebuild all six stored rollups from the fact table."""
    rebuild_period = partial(store_rollup, facts.read(), facts.store)
    run_concurrently(
        facts.spark, *[partial(rebuild_period, period) for period in METRIC_ROLLUPS]
    )


def refresh_metric_rollups(facts: Table, changed_df: DataFrame) -> None:
    """Recompute the buckets containing the location-days in ``changed_df`` for all six rollups."""

    def refresh_period(period: str) -> None:
        _create_metric_views(
            refresh_rollup(facts, METRIC_ROLLUPS[period], changed_df), period
        )

    run_concurrently(
        facts.spark, *[partial(refresh_period, period) for period in METRIC_ROLLUPS]
    )


def read_all_rollups(store: Store) -> DataFrame:
    """Return the union of the six stored rollups, tagged with ``metric`` and ``width_days``."""
    rollups_by_width = {
        rollup.width_days: _read_stacked_rollup(store.table(rollup.spec))
        for rollup in METRIC_ROLLUPS.values()
    }
    return move_column(union_tagged(rollups_by_width, "width_days"), "metric", 0)


def build_weekly_report(
    totals: DataFrame, locations: DataFrame, country: str
) -> DataFrame:
    """Return a country's weekly confirmed-case statistics, sorted by location and week.

    The totals are filtered to the country first, so only its rows are shuffled.
    """
    country_locations = filter_equal(locations, {"country_region": country})
    facts = with_daily_deltas(totals.join(country_locations, "loc_id", "left_semi"))
    weekly_df = select_metric_rollup(
        METRIC_ROLLUPS["weekly"].aggregate(facts), "confirmed"
    )
    return sort_rows(
        join_dimension(weekly_df, country_locations, "loc_id", PLACE),
        ["loc_id", "bucket"],
    )


def weekly_country_report(
    spark: SparkSession, sf_dir: str, country: str = "US"
) -> DataFrame:
    """Build the weekly confirmed-case report for every location in a country."""
    totals = load_table(spark, sf_dir, "location_totals")
    return build_weekly_report(totals, load_table(spark, sf_dir, "locations"), country)


def three_day_rollups(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Write and return the three-day statistics for each metric and location."""
    facts = with_daily_deltas(load_table(spark, sf_dir, "location_totals"))
    return _read_stacked_rollup(
        store_rollup(facts, store or Store.scratch(spark), "3days")
    )


def weekly_rollups(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Write and return the weekly (Monday to Sunday) statistics for each metric and location."""
    facts = with_daily_deltas(load_table(spark, sf_dir, "location_totals"))
    return _read_stacked_rollup(
        store_rollup(facts, store or Store.scratch(spark), "weekly")
    )


def expire_old_chunks(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2020, 3, 5)
) -> DataFrame:
    """Apply a retention cutoff to stored facts, and return their three-day confirmed rollup."""
    store = Store.scratch(spark)
    facts = store_facts(load_table(spark, sf_dir, "location_totals"), store)
    rollup_table = store_rollup(facts.read(), store, "3days")
    drop_chunks_before(facts, cutoff, cascade=[METRIC_ROLLUPS["3days"]])
    return select_metric_rollup(rollup_table.read(), "confirmed")


def _create_metric_views(rollup_table: Table, period: str) -> Table:
    for metric in METRICS:
        columns = ", ".join(["loc_id", "bucket", *metric_statistics_exprs(metric)])
        rollup_table.store.define_view(
            f"{metric}_{period}", f"SELECT {columns} FROM {rollup_table.name}"
        )
    return rollup_table


def _read_stacked_rollup(rollup_table: Table) -> DataFrame:
    return stack_statistics(rollup_table.read(), ["loc_id"], METRICS)
