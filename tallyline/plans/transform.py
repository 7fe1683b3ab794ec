"""Batch transform: apply one recipe to every file in a folder and export each result separately."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit, md5, when

from tallyline.folders import write_success_marker, require_empty
from tallyline.functions.text import empty_if_null, file_stem, strip_extension
from tallyline.functions.values import quote_name
from tallyline.model import PLACE, POINT, TIME
from tallyline.operators.columns import ColumnError, cast_columns
from tallyline.operators.ordering import assign_ids
from tallyline.operators.recipes import (
    DATASET_COLUMN,
    POSITION_COLUMN,
    Step,
    apply_recipe,
    validate_recipe,
    apply_recipe_with_rejects,
    get_data_columns,
)
from tallyline.operators.reshape import union_inputs
from tallyline.operators.skew import join_lookup, with_group_aggregates
from tallyline.plans.imports import CSV_COLUMNS, PLACE_COLUMN_MAPPING, load_files
from tallyline.session import materialize, new_scratch_folder
from tallyline.sinks.files import safe_file_name
from tallyline.sinks.templates import build_template
from tallyline.sinks.text import add_named_files
from tallyline.sources.csv_files import read_by_header
from tallyline.sources.files import read_files
from tallyline.sources.formats import import_datasets
from tallyline.sources.sheets import SHEET_TABLES
from tallyline.sources.tables import load_table

REJECTED_FOLDER = "_rejected"
_REJECTED_SCHEMA = "file_name string, reason string, row string"

LOCATION_LOOKUP_STEP = {
    "op": "lookup",
    "dimension": "locations",
    "on": PLACE,
    "values": ["loc_id"],
    "order": ["loc_id"],
    "null_as_empty": True,
}

FATALITY_RECIPE = (
    {"op": "number_rows", "name": "row_no"},
    {"op": "rename", "mapping": PLACE_COLUMN_MAPPING},
    LOCATION_LOOKUP_STEP,
    {"op": "cast", "types": {"confirmed": "int", "deaths": "int"}},
    {"op": "add", "name": "fatality", "expression": "try_divide(deaths, confirmed)"},
    {"op": "select", "names": ["row_no", *PLACE, "loc_id", "fatality"]},
    {"op": "move", "name": "loc_id", "index": 1},
)

# Unpivots a wide sheet to one row per location and day. The lookup comes before the unpivot, so it
# runs once per row instead of once per cell.
SHEET_RECIPE = (
    LOCATION_LOOKUP_STEP,
    {"op": "remove", "names": [*PLACE, *POINT]},
    {"op": "move", "name": "loc_id", "index": 0},
    {"op": "unpivot", "start": "d_1_22_20", "key": TIME, "value": "observation_count"},
    {
        "op": "update",
        "name": TIME,
        "expression": f"to_date(substr({TIME}, 3), 'M_d_yy')",
    },
    {"op": "cast", "types": {"observation_count": "int"}},
)


def transform_folder(
    spark: SparkSession,
    input_folder: str,
    steps: Sequence[Step],
    lookups: Mapping[str, DataFrame],
    output_folder: str,
    encoding: str = "UTF-8",
    **options: object,
) -> DataFrame:
    """Run ``transform_files`` on the files in a folder, forwarding ``options``."""
    files = read_files(spark, input_folder, encoding)
    return transform_files(files, steps, lookups, output_folder, **options)


def transform_files(
    files: DataFrame,
    steps: Sequence[Step],
    lookups: Mapping[str, DataFrame],
    output_folder: str,
    read: Mapping[str, object] | None = None,
    write: Mapping[str, str] | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Treat each file as a dataset, apply the steps, and export it as ``<dataset>.<format>``.

    ``read`` is passed to ``import_datasets`` and ``write`` to ``build_template``; both default to
    CSV. With ``split_by``, each dataset is exported as one file per value of that column instead.

    Datasets with the same columns share one query plan, so the number of Spark jobs depends on the
    number of schemas, not files. Files that are unreadable or whose columns are incompatible with
    the steps are not exported. They are recorded as JSON in the ``_rejected`` subfolder, along with
    any rows rejected by a step.

    Returns each file's ``dataset`` and either its ``export_name`` or its rejection ``reason``.
    """
    spark = files.sparkSession
    validate_recipe(steps, lookups)
    require_empty(spark, output_folder)
    write = {"format": "csv", **(write or {})}
    schema_groups, unreadable_files = import_datasets(files, **(read or {}))
    datasets = materialize(assign_dataset_names(files))
    rejected_folder = f"{output_folder}/{REJECTED_FOLDER}"

    def write_rejects(rejected_df: DataFrame) -> None:
        rejected_df.write.json(rejected_folder, mode="append")

    def build_export_name(*columns: str) -> Column:
        return safe_file_name(concat(*columns, lit(f".{write['format']}")))

    write_rejects(unreadable_files)
    for file_names, group_df in schema_groups:
        try:
            input_df = group_df.toDF(
                DATASET_COLUMN, POSITION_COLUMN, *group_df.columns[2:]
            )
            result_df, rejected_rows = apply_recipe_with_rejects(
                input_df, steps, lookups
            )
            template = build_template(get_data_columns(result_df), **write)
            records = result_df.select(
                col(DATASET_COLUMN).alias("file_name"),
                POSITION_COLUMN,
                template.row.alias("text"),
                _export_name_suffix(split_by),
            )
        except (AnalysisException, ColumnError) as error:
            write_rejects(
                file_names.withColumn(
                    "reason", lit(f"unfit: {str(error).splitlines()[0]}")
                )
            )
            continue
        if not split_by:
            # Add placeholder rows with no text so that empty datasets still produce an output file.
            records = union_inputs(
                [records, file_names.select("file_name", _export_name_suffix(None))]
            )
        export_df = join_lookup(
            records, datasets.join(file_names, "file_name"), ["file_name"]
        )
        export_template = replace(template, row=col("text"))
        add_named_files(
            export_df,
            output_folder,
            export_template,
            build_export_name("stem", "part"),
            [POSITION_COLUMN],
        )
        write_rejects(rejected_rows.withColumnRenamed("dataset", "file_name"))
    write_success_marker(spark, output_folder)

    rejected_files = spark.read.json(rejected_folder, _REJECTED_SCHEMA).filter(
        "row IS NULL"
    )
    export_name_col = when(col("reason").isNull(), build_export_name("stem")).alias(
        "export_name"
    )
    manifest_df = datasets.join(rejected_files, "file_name", "left")
    return manifest_df.select("file_name", "dataset", export_name_col, "reason")


def batch_transform_export(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Add a location ID and a fatality ratio to every CSV bulletin and return the exported rows."""
    folder = output_folder or new_scratch_folder(spark, "transformed")
    lookups = {"locations": load_table(spark, sf_dir, "locations")}
    files = load_files(spark, sf_dir, "csv")
    manifest_df = transform_files(
        files, FATALITY_RECIPE, lookups, folder, {"columns": CSV_COLUMNS}
    )
    columns = ["row_no", "loc_id", *PLACE, "fatality"]
    exported_df = read_by_header(read_files(spark, folder), columns)
    typed_df = cast_columns(
        exported_df, {"row_no": "bigint", "loc_id": "bigint", "fatality": "double"}
    )
    typed_df = typed_df.withColumnRenamed("file_name", "export_name")
    joined_df = join_lookup(
        typed_df, manifest_df.filter("reason IS NULL"), ["export_name"]
    )
    return joined_df.select("file_name", "dataset", *columns)


def reshape_sheet_by_recipe(
    spark: SparkSession, sf_dir: str, metric: str = "deaths"
) -> DataFrame:
    """Unpivot a sheet to one row per non-blank cell using ``SHEET_RECIPE``.

    Location IDs come from the confirmed sheet. Unmatched places get a null ID, and unparseable
    cells get a null count.
    """
    confirmed_df = load_table(spark, sf_dir, SHEET_TABLES["confirmed"]).select(
        "row_pos", *PLACE
    )
    lookups = {"locations": assign_ids(confirmed_df, ["row_pos"], "loc_id")}
    sheet = load_table(spark, sf_dir, SHEET_TABLES[metric])
    dataset = sheet.withColumns(
        {DATASET_COLUMN: lit(metric), POSITION_COLUMN: col("row_pos")}
    )
    return apply_recipe(dataset, SHEET_RECIPE, lookups).drop(
        DATASET_COLUMN, POSITION_COLUMN
    )


def assign_dataset_names(files: DataFrame) -> DataFrame:
    """Derive each file's ``dataset`` name and export ``stem``, appending a hash if stems collide."""
    stems = files.select("file_name", file_stem("file_name").alias("stem"))
    stem_counts = with_group_aggregates(stems, ["stem"], count("*").alias("namesakes"))
    unique_stem = concat_ws("-", "stem", when(col("namesakes") > 1, md5("file_name")))
    dataset_name = strip_extension("file_name").alias("dataset")
    return stem_counts.select("file_name", dataset_name, unique_stem.alias("stem"))


def _export_name_suffix(split_by: str | None) -> Column:
    """Build the export name suffix, escaping underscores in the value to avoid name collisions."""
    if split_by is None:
        return lit("").alias("part")
    value = empty_if_null(col(quote_name(split_by)).cast("string"))
    escaped = F.replace(F.replace(value, lit("%"), lit("%25")), lit("_"), lit("%5F"))
    return concat(lit("_"), escaped).alias("part")
