"""Normalize three wide sheets (one column per date) into a single fact table.

Cells stay packed in one array per sheet row during joins, validation and shuffles. They are only
exploded to one row per day after repartitioning, in the task that aggregates their location.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, get, lit, posexplode, when

from tallyline.functions.text import is_blank, parse_count
from tallyline.functions.values import any_of
from tallyline.model import METRICS, PLACE, POINT, TIME, TOTALS
from tallyline.operators.columns import compute_once, force_not_null
from tallyline.operators.constraints import (
    ValidationResult,
    check_constraints,
    require_no_violations,
)
from tallyline.operators.ordering import assign_ids
from tallyline.operators.reshape import pivot_metrics, union_inputs, union_tagged
from tallyline.operators.skew import join_lookup
from tallyline.plans import schema
from tallyline.plans.facts import with_daily_deltas
from tallyline.session import materialize, run_concurrently
from tallyline.sinks.catalog import Store, Table
from tallyline.sources.csv_parts import RAGGED
from tallyline.sources.sheets import (
    load_sheets,
    parse_day_columns,
    ensure_ragged_column,
)

Sheets = Mapping[str, DataFrame]


def sheet_rows(sheets: Sheets) -> DataFrame:
    """Union all sheets into rows with a ``metric`` and parallel ``days`` and ``cells`` arrays."""

    def pack_day_columns(sheet: DataFrame) -> DataFrame:
        day_columns = parse_day_columns(sheet)
        date_literals = ", ".join(f"DATE '{day}'" for day in day_columns.values())
        return ensure_ragged_column(sheet).selectExpr(
            "row_pos",
            *PLACE,
            RAGGED,
            f"CAST(array({date_literals}) AS array<date>) AS days",
            f"CAST(array({', '.join(day_columns)}) AS array<string>) AS cells",
        )

    return union_tagged(
        {metric: pack_day_columns(sheet) for metric, sheet in sheets.items()}, "metric"
    )


def unpivot_non_blank_cells(rows: DataFrame) -> DataFrame:
    """Explode ``sheet_rows`` to one row per non-blank ``cell``, with its date and count if valid."""
    exploded = rows.select("*", posexplode("cells").alias("index", "cell"))
    non_blank = exploded.filter(~is_blank("cell"))
    id_columns = [
        name for name in rows.columns if name not in ("days", "cells", RAGGED)
    ]
    day = get("days", col("index")).alias(TIME)
    return non_blank.select(
        *id_columns, day, "cell", parse_count("cell").alias("observation_count")
    )


def assign_location_ids(sheet: DataFrame) -> DataFrame:
    """Drop the confirmed sheet's date columns and assign each row a ``loc_id`` by position."""
    places = ensure_ragged_column(sheet).select("row_pos", *PLACE, *POINT, RAGGED)
    return assign_ids(places, ["row_pos"], "loc_id")


def match_rows_to_locations(
    sheets: Sheets, location_rows: DataFrame | None = None
) -> DataFrame:
    """Return ``sheet_rows`` with a ``loc_id`` and a ``status``: ok, repeated, unknown or ragged.

    A place's ID is the position of its first row in the confirmed sheet. Pass the result of
    ``assign_location_ids`` as ``location_rows`` to avoid recomputing it. Only a place's first row
    in each sheet is ``ok``. A ragged row consumes a position but does not define a place.
    """
    if location_rows is None:
        location_rows = assign_location_ids(sheets["confirmed"])
    is_well_formed = col(RAGGED).isNull()
    places = force_not_null(location_rows.filter(is_well_formed), PLACE)
    location_ids = places.groupBy(*PLACE).agg(F.min("loc_id").alias("loc_id"))
    rows = force_not_null(sheet_rows(sheets), PLACE)
    location_lookup = _first_positions(rows.filter(is_well_formed)).join(
        location_ids, list(PLACE)
    )
    status = (
        when(~is_well_formed, "ragged")
        .when(col("loc_id").isNull(), "unknown")
        .when(col("row_pos") > col("first_pos"), "repeated")
        .otherwise("ok")
    )
    joined = join_lookup(rows, location_lookup, ["metric", *PLACE], "left")
    return joined.withColumn("status", status).drop("first_pos")


def normalize_series(
    sheets: Sheets, location_rows: DataFrame | None = None
) -> ValidationResult:
    """Return facts for location-days present in all three sheets, plus rejected rows and cells."""
    rows = materialize(match_rows_to_locations(sheets, location_rows))
    valid_rows = rows.filter("status = 'ok'")
    # A sheet's dates are distinct, so unique rows imply unique location-days for each metric.
    require_no_violations(
        check_constraints(valid_rows, ["metric", "loc_id"]), "the matched sheet rows"
    )
    reason = expr("status || if(status = 'ragged', '_row', '_place')")
    bad_rows = rows.filter("status != 'ok'").withColumns(
        {"reason": reason, "cell": col(RAGGED)}
    )
    bad_cells = unpivot_non_blank_cells(valid_rows).filter("observation_count IS NULL")
    rejected = union_inputs(
        [bad_rows, bad_cells.withColumn("reason", lit("bad_count"))]
    )
    return ValidationResult(
        with_daily_deltas(_pivot_totals(valid_rows, ["loc_id"], complete=True)),
        rejected.select(*schema.REJECTED_CELLS.columns),
    )


def store_normalized(
    sheets: Sheets, store: Store, location_rows: DataFrame | None = None
) -> Table:
    """Normalize the sheets and overwrite the fact table and its quarantine table."""
    facts, rejected = normalize_series(sheets, location_rows)
    fact_table, _ = run_concurrently(
        store.spark,
        lambda: store.table(schema.FACTS).replace(facts),
        lambda: store.table(schema.REJECTED_CELLS).replace(rejected),
    )
    return fact_table


def unpivot_wide_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the sheets to one row per non-blank cell, without looking up locations."""
    return unpivot_non_blank_cells(sheet_rows(load_sheets(spark, sf_dir)))


def audit_wide_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sheet row's location, status and counts of valid, blank and invalid cells."""

    def count_cells(predicate: Callable[[Column], Column]) -> Column:
        return array_size(F.filter("cells", predicate))

    rows_with_counts = compute_once(
        match_rows_to_locations(load_sheets(spark, sf_dir)),
        good_cells=count_cells(lambda cell: parse_count(cell).isNotNull()),
        blank_cells=count_cells(is_blank),
    )
    bad_cell_count = array_size("cells") - col("good_cells") - col("blank_cells")
    return rows_with_counts.withColumn("bad_cells", bad_cell_count).select(
        "metric",
        "row_pos",
        "loc_id",
        "status",
        "good_cells",
        "blank_cells",
        "bad_cells",
    )


def collation_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the place-days excluded from the facts because one or two sheets lack them."""
    rows = force_not_null(sheet_rows(load_sheets(spark, sf_dir)), PLACE)
    first_positions = _first_positions(rows).selectExpr(
        "metric", "first_pos AS row_pos"
    )
    deduplicated = rows.join(first_positions, ["metric", "row_pos"], "left_semi")
    pivoted = _pivot_totals(deduplicated, PLACE, complete=False).dropna(
        "all", subset=TOTALS
    )
    return pivoted.filter(any_of(col(total).isNull() for total in TOTALS))


def _first_positions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("metric", *PLACE).agg(F.min("row_pos").alias("first_pos"))


def _pivot_totals(rows: DataFrame, keys: Sequence[str], complete: bool) -> DataFrame:
    cells = unpivot_non_blank_cells(
        rows.select(*keys, "metric", "days", "cells").repartition(*keys)
    )
    metric_columns = dict(zip(METRICS, TOTALS))
    return pivot_metrics(
        cells, [*keys, TIME], "observation_count", metric_columns, complete
    )
