"""Read raw files into DataFrames.

The importers use two schemas, so they work the same whether the files are stored in a folder or
packed into a table:

* *files*: ``file_name``, ``charset`` and ``content``, one row per file, for many small files;
* *lines*: ``file_name``, ``line_no`` and ``line``, for text files of any size.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    posexplode,
    replace,
    split,
    startswith,
    substr,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyline.folders import qualify_path
from tallyline.functions.delimited import split_lines, strip_carriage_return
from tallyline.functions.text import decode_text
from tallyline.operators.columns import compute_once
from tallyline.operators.skew import join_lookup
from tallyline.session import materialize

# Charsets supported by ``decode_text``, keyed by Python codec name.
_BUILT_IN_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1"}
_BLOCK_KEYS = ("_path", "_offset")


def with_source_file(scan: DataFrame, output_col: str = "file_name") -> DataFrame:
    """Add the source file name to each row of a file scan in any format."""
    return scan.withColumn(output_col, _url_decode_path(col("_metadata.file_name")))


def last_modified(spark: SparkSession, paths: list[str]) -> datetime | None:
    """Return the latest file modification time at or under ``paths``, or ``None`` if no files."""
    listing = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    millis = listing.agg(F.max(unix_millis("modificationTime"))).first()[0]
    return None if millis is None else datetime.fromtimestamp(millis / 1000, UTC)


def read_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read each non-empty file in a folder or glob as one row, stripping its byte order mark.

    Any Python encoding is supported; UTF-8 and ISO-8859-1 are decoded without a Python UDF.
    """
    scan = with_source_file(spark.read.format("binaryFile").load(path))
    charset = _BUILT_IN_CHARSETS.get(codecs.lookup(encoding).name)
    content = col("content") if charset else _as_utf8(col("content"), encoding)
    if charset == "UTF-8":
        without_bom = substr(content, lit(len(codecs.BOM_UTF8) + 1))
        has_bom = startswith(content, lit(codecs.BOM_UTF8))
        content = when(has_bom, without_bom).otherwise(content)
    return scan.select(
        "file_name", lit(charset or "UTF-8").alias("charset"), content.alias("content")
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Return each file's ``file_name`` and decoded ``text``, which is null if decoding fails."""
    return compute_once(files, text=decode_text("content", "charset")).select(
        "file_name", "text"
    )


def rejection_reason(is_malformed: Column) -> Column:
    """Return the rejection reason for a ``decode_files`` row, or null if the row is valid."""
    return when(col("text").isNull(), "undecodable").when(is_malformed, "malformed")


def read_file_lines(files: DataFrame) -> DataFrame:
    """Split files into numbered lines, skipping files that cannot be decoded."""
    lines = posexplode(split_lines("text")).alias("index", "line")
    return (
        decode_files(files)
        .select("file_name", lines)
        .select("file_name", ordinal("index").alias("line_no"), "line")
    )


def ordinal(index_col: str) -> Column:
    """Convert a 0-based ``posexplode`` index to a 1-based number."""
    return col(index_col).cast("bigint") + 1


def read_text_lines(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read numbered lines from a folder's text files of any size, or only those in ``names``."""
    paths = folder if names is None else [f"{folder}/{name}" for name in names]
    return number_scanned_rows(
        scan_text(spark.read, paths, encoding), "line_no", folder
    )


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    encoding: str = "UTF-8",
    keep_carriage_returns: bool = False,
) -> DataFrame:
    """Return a batch or streaming scan with one row per ``line``, for ``number_scanned_rows``.

    Lines end in LF or CRLF. Lines that cannot be decoded are null.
    """
    charset = _BUILT_IN_CHARSETS.get(codecs.lookup(encoding).name)
    if charset is None:
        raise ValueError(f"{encoding} cannot be split between tasks; use read_files")
    line = decode_text(col("value").cast("binary"), lit(charset))
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        (line if keep_carriage_returns else strip_carriage_return(line)).alias("line"),
        *block_columns(),
    )


def block_columns() -> list[Column]:
    """Return the file metadata columns that ``number_scanned_rows`` needs to order a scan."""
    metadata_cols = ("_metadata.file_path", "_metadata.file_block_start")
    return [col(source).alias(name) for source, name in zip(metadata_cols, _BLOCK_KEYS)]


def number_scanned_rows(
    scan: DataFrame, id_col: str, folder: str | None = None
) -> DataFrame:
    """Number scanned rows from 1 in file order, without sorting them.

    If ``folder`` is given, numbering restarts for each ``file_name`` in it, and a subfolder is
    treated as one multipart file. Otherwise, all scanned files are treated as parts of one file.
    A task reads each file block in order, so row numbers can be derived from the cumulative row
    counts of the blocks.
    """
    rows = materialize(scan.withColumn(id_col, monotonically_increasing_id()))
    blocks = rows.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("size"), F.max(id_col).alias("last")
    )
    file_name = _entry_name(scan.sparkSession, folder) if folder else lit("")
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy(*_BLOCK_KEYS)
    )
    offsets = blocks.withColumn("file_name", file_name).select(
        *_BLOCK_KEYS, "file_name", (running_count - col("last")).alias("_shift")
    )
    return join_lookup(rows, offsets, _BLOCK_KEYS).select(
        "file_name",
        (col(id_col) + col("_shift")).alias(id_col),
        *[column for column in scan.columns if column not in _BLOCK_KEYS],
    )


def _entry_name(spark: SparkSession, folder: str) -> Column:
    """Return the name of the direct child of ``folder`` that equals or contains ``_path``."""
    depth = len([part for part in qualify_path(spark, folder).split("/") if part])
    parts = split("_path", "/+")
    return _url_decode_path(coalesce(get(parts, depth), element_at(parts, -1)))


def _url_decode_path(path_part: Column) -> Column:
    return url_decode(replace(path_part, lit("+"), lit("%2B")))


def _as_utf8(content: Column, encoding: str) -> Column:
    def transcode(data: bytes) -> bytes | None:
        try:
            return data.decode(encoding).encode()
        except UnicodeError:
            return None

    @pandas_udf("binary")
    def transcode_udf(contents: pd.Series) -> pd.Series:
        return contents.map(transcode)

    return transcode_udf(content)
