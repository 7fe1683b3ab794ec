"""Import case count bulletins in various file formats from the ``import_files`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, when

from tallyline.functions.text import empty_if_null, is_blank, parse_count
from tallyline.model import METRICS, PLACE
from tallyline.operators.columns import cast_columns, rename_columns
from tallyline.operators.constraints import ValidationResult
from tallyline.operators.ordering import group_records
from tallyline.operators.reshape import union_inputs
from tallyline.plans import schema
from tallyline.session import materialize, run_concurrently
from tallyline.sinks.catalog import Store
from tallyline.sinks.loading import append_new
from tallyline.sources.archives import read_archives
from tallyline.sources.csv_files import (
    read_file_records,
    guess_types,
    read_by_header,
    read_inferred,
)
from tallyline.sources.discovery import discover_records, to_typed_cells
from tallyline.sources.documents import read_json_records, read_xml_records
from tallyline.sources.files import read_file_lines
from tallyline.sources.lines import (
    LineOptions,
    read_delimited,
    read_fixed_width,
    read_lines,
)
from tallyline.sources.tables import load_table

# Maps the bulletins' place columns to their canonical names.
PLACE_COLUMN_MAPPING = {"province": "province_state", "country": "country_region"}

CSV_COLUMNS = ("province", "country", "observed", *METRICS, "rate", "note")
TSV_COLUMNS = (*PLACE, "observed", "confirmed", "deaths")
TSV_LINE_OPTIONS = LineOptions(
    ignore_lines=2, header_lines=1, skip_lines=1, keep_empty_rows=False
)
FIXED_WIDTHS = MappingProxyType(dict(zip(TSV_COLUMNS, (32, 20, 10, 9, 9))))
RECORD_PATH = ("collection", "record")
RECORD_MEMBERS = dict.fromkeys(("province", "country", "observed"), "string") | {
    "confirmed": "int"
}
OUTLINE_COLUMNS = ("country", "province", "confirmed")

# Reader options for each file format, used when no schema is supplied.
DISCOVERY_OPTIONS = MappingProxyType(
    {
        "tsv": {
            "format": "delimited",
            "separator": "\t",
            "quoted": False,
            "ignore_lines": 2,
            "header_lines": 1,
            "skip_lines": 1,
        },
        "fixed": {"format": "fixed", "widths": tuple(FIXED_WIDTHS.values())},
        "json": {"format": "json", "record_path": RECORD_PATH},
        "xml": {"format": "xml", "record_path": RECORD_PATH},
    }
)


def load_files(spark: SparkSession, sf_dir: str, *formats: str) -> DataFrame:
    """Load the ``import_files`` table, filtered to the given file formats."""
    return load_table(spark, sf_dir, "import_files").filter(
        col("file_format").isin(*formats)
    )


def import_delimited_files(
    spark: SparkSession, sf_dir: str, options: LineOptions = TSV_LINE_OPTIONS
) -> DataFrame:
    """Import TSV bulletins using each file's encoding, skipping preamble, header and unit lines."""
    lines = read_file_lines(load_files(spark, sf_dir, "tsv"))
    return _cast_metrics(
        read_delimited(lines, TSV_COLUMNS, "\t", quoted=False, options=options)
    )


def import_fixed_width(
    spark: SparkSession, sf_dir: str, widths: Mapping[str, int] = FIXED_WIDTHS
) -> DataFrame:
    """Import fixed-width bulletins."""
    return _cast_metrics(
        read_fixed_width(read_file_lines(load_files(spark, sf_dir, "fixed")), widths)
    )


def import_line_groups(
    spark: SparkSession, sf_dir: str, lines_per_row: int = 3
) -> DataFrame:
    """Import plain-text bulletins with multiline records."""
    return read_lines(
        read_file_lines(load_files(spark, sf_dir, "lines")), lines_per_row
    )


def import_json_records(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    record_path: Sequence[str] = RECORD_PATH,
    trim: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """Import JSON bulletins, recording unreadable files in ``rejected_files``."""
    files = load_files(spark, sf_dir, "json")
    result = read_json_records(files, record_path, RECORD_MEMBERS, trim, keep_empty)
    return rename_columns(
        _store_rejects_and_get_rows(result, store), PLACE_COLUMN_MAPPING
    )


def import_xml_records(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    record_path: Sequence[str] = RECORD_PATH,
    trim: bool = False,
    keep_empty: bool = True,
) -> DataFrame:
    """Import XML bulletins, recording unreadable files in ``rejected_files``."""
    files = load_files(spark, sf_dir, "xml")
    result = read_xml_records(files, record_path, RECORD_MEMBERS, trim, keep_empty)
    return rename_columns(
        _store_rejects_and_get_rows(result, store), PLACE_COLUMN_MAPPING
    )


def import_archives(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Import the CSV files in all archives, recording corrupt ones in ``rejected_files``."""
    files = load_files(spark, sf_dir, "zip", "tgz")
    columns = (*PLACE, "observed", *METRICS)
    result = read_archives(files, columns, is_zip=col("file_format") == "zip")
    return _cast_metrics(_store_rejects_and_get_rows(result, store))


def union_files_by_header(
    spark: SparkSession, sf_dir: str, columns: Sequence[str] = CSV_COLUMNS
) -> DataFrame:
    """Union CSV bulletins with differing schemas, tagging each row with its source file."""
    return read_by_header(load_files(spark, sf_dir, "csv"), columns)


def guess_value_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each CSV bulletin and include the supporting cell counts."""
    return guess_types(load_files(spark, sf_dir, "csv"))


def import_typed_columns(
    spark: SparkSession, sf_dir: str, columns: Sequence[str] = CSV_COLUMNS
) -> DataFrame:
    """Import all CSV bulletins into one DataFrame with inferred column types."""
    return read_inferred(load_files(spark, sf_dir, "csv"), columns)


def import_discovered_columns(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    options: Mapping[str, Mapping[str, object]] = DISCOVERY_OPTIONS,
) -> DataFrame:
    """Import every non-empty bulletin cell, with its column name and type inferred per file.

    ``options`` holds the ``discover_records`` arguments for each file format to import.
    Unreadable files are recorded in ``rejected_files``.
    """
    readers = [
        partial(
            discover_records, load_files(spark, sf_dir, file_format), **format_options
        )
        for file_format, format_options in options.items()
    ]
    result = ValidationResult(
        *map(union_inputs, zip(*run_concurrently(spark, *readers)))
    )
    return to_typed_cells(_store_rejects_and_get_rows(result, store))


def parse_outline_rows(files: DataFrame) -> DataFrame:
    """Parse outline bulletins, tagging each row with the ``record_no`` of its country block."""
    rows = materialize(read_delimited(read_file_records(files), OUTLINE_COLUMNS))
    return group_records(rows, "country", ["line_no"], ["file_name"])


def group_outline_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate outline bulletins to one row per country block.

    In this format, the country appears only on the first line of each block.
    """
    provinces = collect_list(struct("line_no", empty_if_null("province").alias("name")))
    return (
        parse_outline_rows(load_files(spark, sf_dir, "outline"))
        .groupBy("file_name", "record_no")
        .agg(
            F.max(when(~is_blank("country"), col("country"))).alias("country_region"),
            count("*").alias("row_count"),
            sort_array(provinces)["name"].alias("provinces"),
            F.sum(parse_count("confirmed")).alias("confirmed"),
        )
    )


def _cast_metrics(df: DataFrame) -> DataFrame:
    return cast_columns(df, {name: "int" for name in METRICS if name in df.columns})


def _store_rejects_and_get_rows(
    result: ValidationResult, store: Store | None
) -> DataFrame:
    store = store or Store.scratch(result.rows.sparkSession)
    append_new(result.rejected, store.table(schema.REJECTED_FILES))
    return result.rows
