"""Stage sheets with two recipes: one builds a location lookup, the other joins it and unpivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyline.folders import require_empty
from tallyline.model import PLACE, POINT, TIME
from tallyline.operators.columns import cast_columns
from tallyline.operators.constraints import require_no_violations
from tallyline.operators.joins import join_dimension
from tallyline.operators.recipes import (
    DATASET_COLUMN,
    POSITION_COLUMN,
    Step,
    apply_recipe,
    apply_recipe_with_rejects,
)
from tallyline.operators.reshape import union_inputs, union_tagged
from tallyline.plans import schema
from tallyline.plans.rebuild import US_ATTRIBUTES
from tallyline.plans.transform import LOCATION_LOOKUP_STEP
from tallyline.session import run_concurrently, new_scratch_folder
from tallyline.sinks.catalog import Store, Table
from tallyline.sinks.loading import replace_table
from tallyline.sinks.text import write_delimited
from tallyline.sources.csv_files import load_csv
from tallyline.sources.csv_parts import RAGGED, read_csv_parts
from tallyline.sources.sheets import load_sheets
from tallyline.sources.tables import load_table

_PROPERTIES = {"continent": "continent", **US_ATTRIBUTES}
_ATTRIBUTES = ("continent", "us_state", "us_county", "us_locality")

# Assigns a location ID to each sheet row and adds the geocoded attributes for its coordinates.
LOOKUP_RECIPE = (
    {"op": "select", "names": [*PLACE, *POINT]},
    {"op": "number_rows", "name": "loc_id"},
    {"op": "fetch", "cache": "responses", "request": POINT, "name": "answer"},
    {
        "op": "extract_json",
        "column": "answer",
        "paths": {
            name: f"$.features[0].properties.{key}" for name, key in _PROPERTIES.items()
        },
    },
    *[
        {
            "op": "update",
            "name": name,
            "expression": f"if(country_region = 'US', {name}, NULL)",
        }
        for name in US_ATTRIBUTES
    ],
    {"op": "select", "names": ["loc_id", *PLACE, *POINT, *_ATTRIBUTES]},
)

# Unpivots any sheet to (ID, date, count) rows. Date columns start at the third remaining column.
UNPIVOT_RECIPE = (
    {"op": "force_not_null", "names": PLACE},
    LOCATION_LOOKUP_STEP,
    {"op": "reject", "where": "loc_id IS NULL", "reason": "unknown_place"},
    {"op": "reject_repeats", "on": ["loc_id"], "reason": "repeated_place"},
    {"op": "remove", "names": [*PLACE, *POINT]},
    {"op": "move", "name": "loc_id", "index": 0},
    {"op": "unpivot", "start": 3, "key": TIME, "value": "cell"},
    {
        "op": "update",
        "name": TIME,
        "expression": f"to_date(substr({TIME}, 3), 'M_d_yy')",
    },
    {"op": "add", "name": "observation_count", "expression": "cell"},
    {"op": "cast", "types": {"observation_count": "int"}},
    {"op": "reject", "where": "observation_count IS NULL", "reason": "bad_count"},
    {"op": "select", "names": ["loc_id", TIME, "observation_count"]},
)


def stage_sheets(
    sheets: Mapping[str, DataFrame],
    responses: DataFrame,
    store: Store,
    export_folder: str,
    lookup_recipe: Sequence[Step] = LOOKUP_RECIPE,
    unpivot_recipe: Sequence[Step] = UNPIVOT_RECIPE,
) -> DataFrame:
    """Export a lookup and the unpivoted sheets, load the staging tables, and return the lookup.

    ``lookup_recipe`` runs on the confirmed sheet and may fetch from ``responses``. Its CSV export
    is read back as ``locations`` for ``unpivot_recipe``, which runs on every sheet and must output
    ID, date and count columns. The rows it rejects overwrite the ``rejected_rows`` table.
    """
    spark = store.spark
    require_empty(spark, export_folder)
    datasets = {
        metric: sheet.withColumns(
            {DATASET_COLUMN: lit(metric), POSITION_COLUMN: col("row_pos")}
        )
        for metric, sheet in sheets.items()
    }

    locations = apply_recipe(
        datasets["confirmed"], lookup_recipe, {"responses": responses}
    )
    locations = locations.drop(DATASET_COLUMN, POSITION_COLUMN)
    write_delimited(locations, f"{export_folder}/lookup")
    exported_df = read_csv_parts(spark, f"{export_folder}/lookup")
    require_no_violations(exported_df.select(RAGGED).dropna(), "the exported lookup")
    lookup_df = cast_columns(exported_df, dict(locations.dtypes), strict=True).drop(
        "row_pos", RAGGED
    )

    def export_sheet(metric: str) -> DataFrame:
        valid_df, rejected_df = apply_recipe_with_rejects(
            datasets[metric], unpivot_recipe, {"locations": lookup_df}
        )
        write_delimited(
            valid_df.drop(DATASET_COLUMN, POSITION_COLUMN), f"{export_folder}/{metric}"
        )
        return rejected_df

    rejected_dfs = run_concurrently(
        spark, *[partial(export_sheet, metric) for metric in sheets]
    )
    run_concurrently(
        spark,
        lambda: store.table(schema.REJECTED_ROWS).replace(union_inputs(rejected_dfs)),
        *[
            partial(load_staging, f"{export_folder}/{metric}", store, metric)
            for metric in sheets
        ],
    )
    return lookup_df


def load_staging(path: str, store: Store, metric: str) -> Table:
    """Overwrite a metric's staging table from (ID, date, count) CSV columns, mapped by position.

    A wrong field count, invalid value, null or duplicate key fails the load and leaves the table
    unchanged.
    """
    staging_table = store.table(schema.STAGED_COUNTS[metric])
    return replace_table(
        load_csv(store.spark, path, staging_table.spec.columns), staging_table
    )


def stage_sheets_by_recipes(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    export_folder: str | None = None,
    lookup_recipe: Sequence[Step] = LOOKUP_RECIPE,
    unpivot_recipe: Sequence[Step] = UNPIVOT_RECIPE,
) -> DataFrame:
    """Run ``stage_sheets`` and return the union of the staging tables with location attributes."""
    store = store or Store.scratch(spark)
    lookup_df = stage_sheets(
        load_sheets(spark, sf_dir),
        load_table(spark, sf_dir, "geocode_responses"),
        store,
        export_folder or new_scratch_folder(spark, "staging"),
        lookup_recipe,
        unpivot_recipe,
    )
    counts_by_metric = {
        metric: store.table(spec).read()
        for metric, spec in schema.STAGED_COUNTS.items()
    }
    counts = union_tagged(counts_by_metric, "metric")
    enriched_df = join_dimension(counts, lookup_df, "loc_id", _ATTRIBUTES)
    return enriched_df.select(*counts.columns, *_ATTRIBUTES)
