"""Importers for CSV files with a header row and possibly multiline fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count_if,
    get,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyline.functions.delimited import is_well_formed, split_fields, split_records
from tallyline.functions.text import infer_cell_type, null_if_empty
from tallyline.operators.columns import cast_columns, compute_once
from tallyline.sources.files import decode_files, ordinal, read_files

# Spark CSV reader and writer options that escape quotes by doubling them and preserve whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CELL_KINDS = ("blank", "integer", "decimal", "text")


def load_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Load CSV files into typed columns by position, failing on ragged rows or invalid values."""
    string_schema = StructType([StructField(name, StringType()) for name in types])
    reader = spark.read.options(
        header=True, mode="FAILFAST", columnPruning=False, **CSV_DIALECT
    )
    return cast_columns(reader.csv(path, string_schema), types, strict=True)


def read_csv_dir(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read all CSV files in a folder or glob into one DataFrame, merging their columns by name."""
    return read_by_header(read_files(spark, path, encoding))


def split_records_strict(
    text_col: str, separator: str = ",", ignore_lines: int = 0
) -> Column:
    """Split text into records after skipping ``ignore_lines``; return null if any is malformed."""
    body = col(text_col)
    if ignore_lines:
        body = regexp_replace(text_col, rf"\A(?:[^\n]*+\n?){{{ignore_lines}}}+", "")
    return when(is_well_formed(body, separator), split_records(body))


def read_file_records(
    files: DataFrame, separator: str = ",", ignore_lines: int = 0
) -> DataFrame:
    """Return one *lines* row per record, skipping files that are malformed after the preamble."""
    record = posexplode("records").alias("index", "line")
    return (
        _split_files(files, separator, ignore_lines)
        .select("file_name", record)
        .select("file_name", (ordinal("index") + ignore_lines).alias("line_no"), "line")
    )


def read_by_header(
    files: DataFrame, columns: Sequence[str] | None = None, separator: str = ","
) -> DataFrame:
    """Read the data records of all well-formed files, with ``file_name`` and ``record_no``.

    Fields map to string columns by header name, using the first occurrence of a duplicate name.
    Missing columns and empty fields are null. ``columns`` defaults to the union of all headers.
    """
    if columns is None:
        columns = _collect_header_names(files, separator)
    cells = [
        null_if_empty(
            get("fields", array_position("header", name).cast("int") - 1)
        ).alias(name)
        for name in columns
    ]
    data_records = _parse_records(files, separator).filter("record_no > 0")
    return data_records.select("file_name", "record_no", *cells)


def guess_types(files: DataFrame, separator: str = ",") -> DataFrame:
    """Count the cells of each kind and infer the narrowest common type, per file and column."""
    cells = _parse_records(files, separator).select(
        "file_name",
        "record_no",
        "fields",
        posexplode("header").alias("index", "column_name"),
    )
    classified = cells.withColumn(
        "kind", when(col("record_no") > 0, infer_cell_type(get("fields", col("index"))))
    )
    return (
        classified.groupBy(
            "file_name", (col("index") + 1).alias("column_no"), "column_name"
        )
        .agg(
            *[
                count_if(col("kind") == kind).alias(f"{kind}_cells")
                for kind in CELL_KINDS
            ]
        )
        .withColumn("guessed_type", _narrowest_type())
    )


def read_inferred(
    files: DataFrame, columns: Sequence[str] | None = None, separator: str = ","
) -> DataFrame:
    """Read with ``read_by_header`` and cast each column to the type inferred across all files."""
    if columns is None:
        columns = _collect_header_names(files, separator)
    per_file = guess_types(files, separator).filter(col("column_name").isin(*columns))
    counts = [F.sum(f"{kind}_cells").alias(f"{kind}_cells") for kind in CELL_KINDS]
    totals = per_file.groupBy("column_name").agg(*counts)
    types = dict(totals.select("column_name", _narrowest_type()).collect())
    return cast_columns(read_by_header(files, columns, separator), types)


def _narrowest_type() -> Column:
    return (
        when(col("text_cells") > 0, "string")
        .when(col("decimal_cells") > 0, "double")
        .when(col("integer_cells") > 0, "bigint")
        .otherwise("string")
    )


def _collect_header_names(files: DataFrame, separator: str) -> list[str]:
    names = _with_header(files, separator).select(
        posexplode("header").alias("index", "name")
    )
    sorted_names = (
        names.groupBy("name")
        .agg(F.min("index").alias("index"))
        .orderBy("index", "name")
    )
    return [row.name for row in sorted_names.collect()]


def _split_files(files: DataFrame, separator: str, ignore_lines: int = 0) -> DataFrame:
    records = split_records_strict("text", separator, ignore_lines)
    return compute_once(decode_files(files), records=records).drop("text")


def _with_header(files: DataFrame, separator: str) -> DataFrame:
    valid_files = _split_files(files, separator).filter(array_size("records") > 0)
    return valid_files.withColumn("header", split_fields(get("records", 0), separator))


def _parse_records(files: DataFrame, separator: str) -> DataFrame:
    """Parse each record into ``fields`` and attach its file's ``header``, which is record 0."""
    records = _with_header(files, separator).select(
        "file_name", "header", posexplode("records").alias("record_no", "record")
    )
    numbered = records.withColumn("record_no", col("record_no").cast("bigint"))
    return compute_once(numbered, fields=split_fields("record", separator))
