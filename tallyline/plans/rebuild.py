"""Fully rebuild the location table, the fact table and all rollups from the sheets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyline.functions.documents import json_field
from tallyline.functions.text import (
    is_blank,
    null_if_empty,
    parse_latitude,
    parse_longitude,
)
from tallyline.functions.values import value_if
from tallyline.model import POINT
from tallyline.operators.columns import project_points
from tallyline.operators.constraints import ValidationResult
from tallyline.operators.enrich import get_cached_responses
from tallyline.operators.profile import table_counts
from tallyline.operators.skew import join_lookup
from tallyline.plans import schema
from tallyline.plans.geocoding import with_parsed_documents
from tallyline.plans.normalize import assign_location_ids, store_normalized
from tallyline.plans.progress import read_last_run, save_last_run
from tallyline.plans.rollups import read_all_rollups, rebuild_metric_rollups
from tallyline.session import run_concurrently, new_scratch_folder
from tallyline.sinks.catalog import Store, Table
from tallyline.sinks.loading import compact_table
from tallyline.sinks.text import write_delimited
from tallyline.sources.csv_parts import RAGGED
from tallyline.sources.files import last_modified
from tallyline.sources.sheets import SHEET_TABLES, read_wide
from tallyline.sources.tables import load_table, table_path

# Maps each US-only location column to its geocoder property.
US_ATTRIBUTES = {"us_locality": "locality", "us_state": "region", "us_county": "county"}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildSummary:
    """Row counts of the rebuilt fact and location tables."""

    facts: int
    locations: int


def build_locations(location_rows: DataFrame, cache: DataFrame) -> ValidationResult:
    """Enrich the output of ``assign_location_ids`` with area names and projected coordinates.

    Ragged rows and rows missing a country or coordinates are rejected after ID assignment, so the
    remaining IDs still match the fact table. Each cached response is parsed once, regardless of
    how many rows share it.
    """
    latitude = parse_latitude("latitude")
    longitude = parse_longitude("longitude")
    reason = (
        when(col(RAGGED).isNotNull(), "ragged_row")
        .when(is_blank("country_region"), "missing_country")
        .when(latitude.isNull() | longitude.isNull(), "missing_point")
    )
    rows = location_rows.withColumn("reason", reason)
    responses = with_parsed_documents(get_cached_responses(cache, POINT)).filter(
        "document IS NOT NULL"
    )
    attributes = responses.select(
        *POINT,
        col("body").alias("geocode_json"),
        _first_feature_property("continent").alias("continent"),
        *[
            _first_feature_property(source).alias(name)
            for name, source in US_ATTRIBUTES.items()
        ],
    )
    enriched = join_lookup(
        rows.filter("reason IS NULL"), attributes, POINT, "left"
    ).withColumns(
        {
            "province_state": null_if_empty("province_state"),
            "latitude": latitude,
            "longitude": longitude,
            **{
                name: value_if(col("country_region") == "US", name)
                for name in US_ATTRIBUTES
            },
        }
    )
    return ValidationResult(
        project_points(enriched).select(*schema.LOCATIONS.columns),
        rows.filter("reason IS NOT NULL"),
    )


def store_locations(location_rows: DataFrame, cache: DataFrame, store: Store) -> Table:
    """Overwrite the location table and its quarantine table from the confirmed sheet's rows."""
    locations, rejected = build_locations(location_rows, cache)
    location_table, _ = run_concurrently(
        store.spark,
        lambda: store.table(schema.LOCATIONS).replace(locations),
        lambda: store.table(schema.REJECTED_LOCATIONS).replace(rejected),
    )
    return location_table


def rebuild_store(
    paths: Mapping[str, str],
    cache: DataFrame,
    store: Store,
    read_sheet: Callable[[SparkSession, str], DataFrame] = read_wide,
    force: bool = False,
) -> RebuildSummary | None:
    """Rebuild the store from the sheet at each metric's path. Intended to run on a schedule.

    Unless ``force`` is set, skips the rebuild and returns ``None`` if no sheet has changed since
    the last successful run started. That time is saved last, so a failed run is redone in full.
    """
    spark = store.spark
    started_at = datetime.now(UTC)
    facts = store.table(schema.FACTS)
    last_run = None if force else read_last_run(facts)
    if (
        last_run
        and (last_modified(spark, list(paths.values())) or started_at) < last_run
    ):
        _log.info("the sheets have not changed since %s", last_run)
        return None

    save_last_run(facts, None)
    readers = [partial(read_sheet, spark, path) for path in paths.values()]
    sheets = dict(zip(paths, run_concurrently(spark, *readers)))
    location_rows = assign_location_ids(sheets["confirmed"])

    def rebuild_facts() -> None:
        store_normalized(sheets, store, location_rows)
        run_concurrently(
            spark, lambda: compact_table(facts), lambda: rebuild_metric_rollups(facts)
        )

    def rebuild_locations() -> None:
        compact_table(store_locations(location_rows, cache, store))

    run_concurrently(spark, rebuild_facts, rebuild_locations)
    tables = {"facts": facts.read(), "locations": store.table(schema.LOCATIONS).read()}
    summary = RebuildSummary(**dict(table_counts(tables).collect()))
    _log.info("rebuilt %d rows for %d locations", summary.facts, summary.locations)
    save_last_run(facts, started_at)
    return summary


def build_location_lookup(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Rebuild the location table from the confirmed sheet and geocode cache; export it as CSV."""
    location_rows = assign_location_ids(load_table(spark, sf_dir, "wide_confirmed"))
    cache = load_table(spark, sf_dir, "geocode_responses")
    locations = store_locations(
        location_rows, cache, store or Store.scratch(spark)
    ).read()
    write_delimited(
        locations, export_folder or new_scratch_folder(spark, "location_lookup")
    )
    _log.info("stored %d locations", locations.count())
    return locations


def rebuild_series_store(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Run a full rebuild from the tables in ``sf_dir`` and return the union of the six rollups."""
    store = store or Store.scratch(spark)
    paths = {metric: table_path(sf_dir, name) for metric, name in SHEET_TABLES.items()}
    cache = load_table(spark, sf_dir, "geocode_responses")
    rebuild_store(
        paths, cache, store, read_sheet=lambda session, path: session.read.parquet(path)
    )
    return read_all_rollups(store)


def _first_feature_property(name: str) -> Column:
    return null_if_empty(json_field("document", f"$.features[0].properties.{name}"))
