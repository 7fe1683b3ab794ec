"""Build and publish the fact table of running totals and daily deltas per location and day."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyline.functions.values import value_if
from tallyline.model import DAILIES, METRICS, PLACE, POINT, TIME, TOTALS
from tallyline.operators.joins import join_dimension
from tallyline.operators.series import derive_deltas
from tallyline.plans import schema
from tallyline.sinks.catalog import CHUNK, Store, Table
from tallyline.sinks.jdbc import Database, read_jdbc, write_jdbc
from tallyline.sinks.loading import replace_table
from tallyline.sources.tables import load_table

FACT_COLUMNS = ("loc_id", TIME, *TOTALS, *DAILIES)

_log = logging.getLogger(__name__)


def with_daily_deltas(totals: DataFrame) -> DataFrame:
    """Add each metric's daily delta, using the full total if the previous day is missing."""
    return derive_deltas(totals, ["loc_id"], TIME, dict(zip(TOTALS, DAILIES)))


def with_confirmed_delta(totals: DataFrame) -> DataFrame:
    """Add ``rise``, the daily delta of confirmed cases, or null if the previous day is missing."""
    return derive_deltas(
        totals, ["loc_id"], TIME, {"confirmed_total": "rise"}, on_gap="null"
    )


def store_facts(totals: DataFrame, store: Store) -> Table:
    """Overwrite the fact table with the given totals and their daily deltas."""
    return store.table(schema.FACTS).replace(with_daily_deltas(totals))


def publish(
    facts: DataFrame, locations: DataFrame, database: Database
) -> dict[str, int]:
    """Truncate and reload ``locations`` and ``facts`` in a SQL database; return their row counts.

    Standard SQL has no NaN or infinity, so non-finite coordinates are published as null.
    """
    finite_coordinates = {
        name: value_if(F.abs(name) < math.inf, name) for name in POINT
    }
    locations = locations.withColumns(finite_coordinates)
    row_counts = {
        "locations": write_jdbc(
            locations, database, "locations", schema.LOCATIONS.keys
        ),
        "facts": write_jdbc(
            facts.select(*FACT_COLUMNS), database, "facts", schema.FACTS.keys
        ),
    }
    _log.info("published %s", row_counts)
    return row_counts


def derive_daily_counts(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Store and return the location totals with each metric's daily delta."""
    totals = load_table(spark, sf_dir, "location_totals")
    facts = store_facts(totals, store or Store.scratch(spark)).read()
    _log.info("wrote %d facts", facts.count())
    return facts.select(*FACT_COLUMNS)


def store_weekly_chunks(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Validate and store totals in weekly partitions; return per-partition stats and checksums."""
    table = (store or Store.scratch(spark)).table(schema.DAY_TOTALS)
    replace_table(load_table(spark, sf_dir, "location_totals"), table)
    return (
        table.scan()
        .groupBy(CHUNK)
        .agg(
            count("*").alias("row_count"),
            count_distinct("loc_id").alias("location_count"),
            F.min(TIME).alias("first_date"),
            F.max(TIME).alias("last_date"),
            *[
                F.sum(total).alias(f"{metric}_checksum")
                for metric, total in zip(METRICS, TOTALS)
            ],
        )
    )


def publish_to_database(
    spark: SparkSession, sf_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish locations and facts over JDBC, and read back the facts joined to their locations.

    ``database`` defaults to an embedded database, which works only in local mode.
    """
    database = database or Database.embedded()
    facts = with_daily_deltas(load_table(spark, sf_dir, "location_totals"))
    publish(facts, load_table(spark, sf_dir, "locations"), database)
    facts = read_jdbc(spark, database, "facts", "loc_id")
    locations = read_jdbc(spark, database, "locations", "loc_id")
    return join_dimension(facts, locations, "loc_id", PLACE, "left")
