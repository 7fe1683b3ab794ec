"""Text exports. Each export requires an empty output folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    lpad,
    md5,
    spark_partition_id,
    struct,
    when,
)

from tallyline.folders import write_success_marker, require_empty
from tallyline.functions.text import empty_if_null
from tallyline.functions.values import quote_name
from tallyline.operators.ordering import assign_ids
from tallyline.operators.skew import detect_skew
from tallyline.session import new_scratch_folder
from tallyline.sinks.files import write_files
from tallyline.sinks.templates import Template
from tallyline.sources.csv_files import CSV_DIALECT

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_PIECE_DIGITS = 9


def write_delimited(
    df: DataFrame, folder: str, separator: str = ",", rows_per_file: int = 0
) -> None:
    """Write UTF-8 CSV or TSV files, each with a header and at most ``rows_per_file`` rows if set.

    By default each partition becomes one file; after a shuffle, its size follows Spark's advisory
    partition size. Nulls are written as empty fields and empty strings as a pair of quotes.
    Whitespace and backslashes are preserved.
    """
    require_empty(df.sparkSession, folder)
    df.write.options(
        maxRecordsPerFile=rows_per_file, timeZone="UTC", **CSV_DIALECT
    ).csv(
        folder,
        mode="append",
        sep=separator,
        header=True,
        timestampFormat=TIMESTAMP_FORMAT,
    )


def write_templated(
    df: DataFrame, folder: str, template: Template, extension: str = "txt"
) -> None:
    """Write one file per partition, each with the template prefix and suffix, without a shuffle."""
    file_name = format_string(f"part-%05d.{extension}", spark_partition_id())
    require_empty(df.sparkSession, folder)
    write_files(
        df.select(file_name.alias("file"), template.row.alias("text")), folder, template
    )
    write_success_marker(df.sparkSession, folder)


def write_split(
    df: DataFrame,
    folder: str,
    template: Template,
    file_name: Column,
    order_by: Sequence[str],
) -> None:
    """Run ``add_named_files`` on a folder that must be empty, then write the success marker."""
    require_empty(df.sparkSession, folder)
    add_named_files(df, folder, template, file_name, order_by)
    write_success_marker(df.sparkSession, folder)


def add_named_files(
    df: DataFrame,
    folder: str,
    template: Template,
    file_name: Column,
    order_by: Sequence[str],
) -> None:
    """Write each row to the file named by ``file_name``, sorting each file by ``order_by``.

    Unsafe names raise an error, so sanitize data-derived names with ``files.safe_file_name``.

    If a file has too many rows for one task (skew), the rows are sorted and written as pieces in
    parallel. A single task then only has to concatenate the bytes of each file's pieces.
    """
    spark = df.sparkSession
    rows = df.select(
        empty_if_null(file_name.cast("string")).alias("file"),
        struct(*map(quote_name, order_by)).alias("position"),
        template.row.alias("text"),
    )
    staging = (
        new_scratch_folder(spark, "pieces") if detect_skew(rows, ["file"]) else None
    )
    partitioned_df = (
        _write_pieces(rows, staging, template) if staging else rows.repartition("file")
    )
    sorted_df = partitioned_df.sortWithinPartitions("file", "position")
    write_files(sorted_df.drop("position"), folder, template, copy_from=staging)


def write_batches(
    df: DataFrame,
    folder: str,
    template: Template,
    order_by: Sequence[str],
    rows_per_file: int = 1,
    name_format: str = "rows_%06d.txt",
) -> None:
    """Write the sorted rows in batches of ``rows_per_file`` to files numbered from 1."""
    if rows_per_file < 1:
        raise ValueError(f"a file needs at least one row, not {rows_per_file}")
    file_no = floor((col("_row_no") - 1) / rows_per_file) + 1
    numbered = assign_ids(df, order_by, "_row_no")
    write_split(
        numbered, folder, template, format_string(name_format, file_no), ["_row_no"]
    )


def _write_pieces(rows: DataFrame, folder: str, template: Template) -> DataFrame:
    """Write contiguous row ranges as pieces and return one row per piece, partitioned by file."""
    piece_name = concat(lpad(spark_partition_id(), _PIECE_DIGITS, "0"), md5("file"))
    sorted_df = rows.orderBy("file", "position")
    piece_rows = sorted_df.select(
        col("file").alias("whole"), piece_name.alias("file"), "text"
    )
    manifest = write_files(
        piece_rows, folder, replace(template, prefix="", suffix="")
    ).select(
        col("whole").alias("file"),
        col("file").alias("position"),
        when(col("has_rows"), col("file")).alias("text"),
    )
    # The manifest is tiny but references all the data, so AQE must not coalesce its partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartitionByRange(num_partitions, "file")
