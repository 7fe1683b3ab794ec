"""Importers that map fields to columns by position. All take *lines* (see ``files``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    floor,
    get,
    lit,
    min_by,
    regexp_replace,
    substring,
    trim,
    when,
)

from tallyline.functions.delimited import (
    split_raw_fields,
    split_fields,
    split_plain,
    unquote,
)
from tallyline.functions.text import null_if_empty
from tallyline.operators.columns import compute_once, select_columns
from tallyline.operators.constraints import ValidationResult
from tallyline.operators.skew import join_lookup

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class LineOptions:
    """Options for skipping leading lines and handling empty rows and fields.

    A file starts with ``ignore_lines`` of preamble, then ``header_lines``, then ``skip_lines``
    of non-data rows.
    """

    ignore_lines: int = 0
    header_lines: int = 0
    skip_lines: int = 0
    keep_empty_rows: bool = True
    empty_as_null: bool = True

    @property
    def leading_lines(self) -> int:
        """The number of lines before the data."""
        return self.ignore_lines + self.header_lines + self.skip_lines


def read_delimited(
    lines: DataFrame,
    columns: Sequence[str],
    separator: str = ",",
    quoted: bool = True,
    options: LineOptions = LineOptions(header_lines=1),
) -> DataFrame:
    """Split lines into the given string columns; missing fields are null, extra fields ignored.

    If ``quoted`` is false, quotes are literal characters. If true, malformed lines are dropped;
    ``clean_csv`` reports them. For multiline fields, pass ``csv_files.read_file_records`` output.
    """
    fields = (split_fields if quoted else split_plain)("line", separator)
    rows = compute_once(_filter_data_lines(lines, options), fields=fields).filter(
        "fields IS NOT NULL"
    )
    return _bind_columns(rows, "line_no", columns, options)


def read_fixed_width(
    lines: DataFrame, widths: Mapping[str, int], options: LineOptions = LineOptions()
) -> DataFrame:
    """Parse fixed-width lines into trimmed string columns; ``widths`` are in characters."""
    fields = cut_to_widths(col("line"), list(widths.values()))
    rows = _filter_data_lines(lines, options).withColumn("fields", fields)
    return _bind_columns(rows, "line_no", list(widths), options)


def cut_to_widths(line: Column, widths: Sequence[int]) -> Column:
    """Split a fixed-width line into an array of trimmed fields; ``widths`` are in characters."""
    if not widths or min(widths) < 1:
        raise ValueError(f"every column needs a positive width: {widths}")
    starts = accumulate(widths, initial=1)
    return array(
        *[trim(substring(line, start, width)) for start, width in zip(starts, widths)]
    )


def read_lines(
    lines: DataFrame, lines_per_row: int = 1, options: LineOptions = LineOptions()
) -> DataFrame:
    """Group consecutive lines into rows of ``line_1``, ``line_2``, ...; keep a partial last row."""
    if lines_per_row < 1:
        raise ValueError(f"a row needs at least one line, not {lines_per_row}")
    index = col("line_no") - (options.leading_lines + 1)
    fields = [
        F.max(when(index % lines_per_row == n, col("line")))
        for n in range(lines_per_row)
    ]
    rows = (
        _filter_data_lines(lines, options)
        .groupBy("file_name", (floor(index / lines_per_row) + 1).alias("row_no"))
        .agg(array(*fields).alias("fields"))
    )
    return _bind_columns(
        rows, "row_no", [f"line_{n + 1}" for n in range(lines_per_row)], options
    )


def extract_file_headers(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Return each file's first line as ``header``, with ``header_at`` and ``header_fields``.

    A leading byte order mark is stripped. The field count is null if the header is malformed.
    """
    header = regexp_replace(min_by("line", order), rf"\A{BYTE_ORDER_MARK}", "")
    headers = lines.groupBy("file_name").agg(
        F.min(order).alias("header_at"), header.alias("header")
    )
    return headers.withColumn("header_fields", array_size(split_raw_fields("header")))


def with_fields(
    lines: DataFrame, headers: DataFrame, order: str = "line_no"
) -> DataFrame:
    """Return the CSV lines after each header, with a ``fields`` array for ``field_at``.

    ``headers`` comes from ``extract_file_headers``; any extra columns are joined onto the lines.
    ``fields`` is null for a ragged line: one that is malformed, or whose field count differs from
    its file's header.
    """
    joined = join_lookup(lines, headers.drop("header"), ["file_name"])
    return with_checked_fields(joined.filter(col(order) > col("header_at"))).drop(
        "header_at"
    )


def with_checked_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` as in ``with_fields`` to data lines that already have ``header_fields``."""
    matches_header = array_size("fields") == col("header_fields")
    split_lines = compute_once(lines, fields=split_raw_fields("line"))
    return split_lines.withColumn("fields", when(matches_header, col("fields"))).drop(
        "header_fields"
    )


def field_at(position: int) -> Column:
    """Return the unquoted field at a 1-based position, or null if the line has no such field."""
    return unquote(get("fields", position - 1))


def clean_csv(
    lines: DataFrame, columns: Sequence[str], order: str = "line_no"
) -> ValidationResult:
    """Parse lines that match their header's field count into string columns; reject the rest."""
    split_lines = with_fields(lines, extract_file_headers(lines, order), order)
    field_exprs = {name: field_at(position) for position, name in enumerate(columns, 1)}
    valid_rows = compute_once(split_lines.filter("fields IS NOT NULL"), **field_exprs)
    ragged_rows = split_lines.filter("fields IS NULL").withColumn(
        "reason", lit("ragged")
    )
    return ValidationResult(
        select_columns(valid_rows, ["file_name", order, *columns]),
        ragged_rows.select("file_name", order, "line", "reason"),
    )


def _filter_data_lines(lines: DataFrame, options: LineOptions) -> DataFrame:
    return lines.filter(col("line_no") > options.leading_lines)


def _bind_columns(
    df: DataFrame, order_col: str, columns: Sequence[str], options: LineOptions
) -> DataFrame:
    if not options.keep_empty_rows:
        df = df.filter(array_join("fields", "") != "")
    fields = [get("fields", index) for index in range(len(columns))]
    if options.empty_as_null:
        fields = map(null_if_empty, fields)
    return df.select(
        "file_name", order_col, *[c.alias(name) for c, name in zip(fields, columns)]
    )
