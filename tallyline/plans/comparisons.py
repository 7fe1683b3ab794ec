"""Aggregate and compare metrics across locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    datediff,
    grouping_id,
    percentile_approx,
    when,
)

from tallyline.functions.times import day_bucket
from tallyline.model import DAILIES, METRICS, TIME, TOTALS
from tallyline.operators.buckets import get_latest_values
from tallyline.operators.columns import force_not_null
from tallyline.operators.joins import join_dimension
from tallyline.operators.ranking import group_medians, top_k_per_group
from tallyline.operators.skew import join_lookup
from tallyline.plans.facts import with_daily_deltas, with_confirmed_delta
from tallyline.session import materialize
from tallyline.sources.tables import load_table

FACETS = ("continent", "country_region", "us_state", "us_county", "us_locality")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def rank_locations(
    spark: SparkSession, sf_dir: str, metric: str = "confirmed", top: int = 5
) -> DataFrame:
    """Return the top locations by new cases per country and week, with their share of the total."""
    facts = with_daily_deltas(load_table(spark, sf_dir, "location_totals"))
    by_week = facts.groupBy("loc_id", day_bucket(7, TIME).alias("bucket"))
    weekly = by_week.agg(F.sum(f"{metric}_daily").alias("new_cases"))
    locations = load_table(spark, sf_dir, "locations")
    enriched = join_dimension(weekly, locations, "loc_id", ["country_region"])
    group_columns = ["country_region", "bucket"]
    return top_k_per_group(enriched, group_columns, "new_cases", top).select(
        *group_columns,
        "loc_id",
        "new_cases",
        col("rank").cast("int").alias("case_rank"),
        "share",
    )


def facet_totals(
    spark: SparkSession, sf_dir: str, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Roll up the latest totals by ``facets``; ``''`` means unknown and null marks a subtotal."""
    latest = get_latest_values(
        load_table(spark, sf_dir, "location_totals"), ["loc_id"], TIME, TOTALS
    )
    enriched = join_dimension(
        latest, load_table(spark, sf_dir, "locations"), "loc_id", facets
    )
    return (
        force_not_null(enriched, facets)
        .rollup(*facets)
        .agg(
            (len(facets) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("location_count"),
            *[F.sum(total).alias(metric) for metric, total in zip(METRICS, TOTALS)],
        )
        .select("depth", *facets, "location_count", *METRICS)
    )


def continent_daily_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum daily deltas per continent.

    ``restarted_count`` counts locations with no previous-day total, whose delta is therefore
    their full running total.
    """
    facts = with_confirmed_delta(
        with_daily_deltas(load_table(spark, sf_dir, "location_totals"))
    )
    locations = load_table(spark, sf_dir, "locations")
    enriched = join_dimension(facts, locations, "loc_id", ["continent"], "left")
    return (
        force_not_null(enriched, ["continent"])
        .groupBy("continent", TIME)
        .agg(
            count("*").alias("location_count"),
            count_if(col("rise").isNull()).alias("restarted_count"),
            *[
                F.sum(daily).alias(f"new_{metric}")
                for metric, daily in zip(METRICS, DAILIES)
            ],
        )
    )


def align_since_threshold(
    spark: SparkSession, sf_dir: str, threshold: int = 100
) -> DataFrame:
    """Align locations by days since reaching ``threshold`` cases and add each day's peer median."""
    totals = load_table(spark, sf_dir, "location_totals")
    qualifying_date = when(col("confirmed_total") >= threshold, col(TIME))
    day_no = datediff(TIME, F.min(qualifying_date).over(Window.partitionBy("loc_id")))
    numbered = totals.select("loc_id", day_no.alias("day_no"), TIME, "confirmed_total")
    aligned = materialize(numbered.filter("day_no >= 0"))
    peer_medians = group_medians(aligned, ["day_no"], "confirmed_total")
    return join_lookup(aligned, peer_medians, ["day_no"]).selectExpr(
        *aligned.columns, "size AS peer_count", "median AS peer_median"
    )


def approx_daily_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of new cases for benchmarking locations."""
    deltas = with_confirmed_delta(load_table(spark, sf_dir, "location_totals")).filter(
        "rise IS NOT NULL"
    )
    quantiles = percentile_approx("rise", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return deltas.groupBy(TIME).agg(
        count("*").alias("location_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
