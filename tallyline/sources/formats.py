"""Single entry point for all importers, so the format and its options can come from config."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit, size

from tallyline.operators.columns import move_column
from tallyline.operators.constraints import ValidationResult
from tallyline.operators.ordering import number_rows
from tallyline.session import materialize
from tallyline.sources.archives import read_archives
from tallyline.sources.csv_files import (
    read_file_records,
    read_by_header,
    split_records_strict,
)
from tallyline.sources.discovery import group_by_layout, discover_records
from tallyline.sources.documents import read_json_records, read_xml_records
from tallyline.sources.files import read_file_lines, decode_files, rejection_reason
from tallyline.sources.lines import (
    LineOptions,
    read_delimited,
    read_fixed_width,
    read_lines,
)


class Datasets(NamedTuple):
    """Imported files grouped by schema, plus the ``rejected`` files with a ``reason``.

    Each entry in ``layouts`` pairs the ``file_name`` of every file in a group with the group's
    rows. Rows contain ``file_name``, an ordering number within the file, then the data columns.
    """

    layouts: Iterable[tuple[DataFrame, DataFrame]]
    rejected: DataFrame


def import_datasets(
    files: DataFrame, format: str = "csv", **options: object
) -> Datasets:
    """Import each of the *files* as a dataset.

    ==========  ==========================  ==================================================
    ``format``  schema declared by          additional options
    ==========  ==========================  ==================================================
    csv         ``columns``, by header      ``separator``
    delimited   ``columns``, by position    ``separator``, ``quoted`` and ``LineOptions``
    fixed       ``widths`` as a mapping     ``LineOptions``
    json, xml   ``members``                 ``record_path``; ``trim``, ``keep_empty`` if declared
    lines       the format itself           ``lines_per_row`` and ``LineOptions``
    archive     ``columns``, required       ``suffix``
    ==========  ==========================  ==================================================

    If no schema is declared, columns are inferred per file. They are read as strings unless
    ``guess_types`` is set; see ``discovery``. ``typed_csv`` is ``csv`` with type inference enabled.
    """
    if format == "typed_csv":
        format = "csv"
        options = {**options, "guess_types": True}
    importers = {
        "csv": _import_csv,
        "delimited": _import_delimited,
        "fixed": _import_fixed_width,
        "lines": _import_lines,
        "json": read_json_records,
        "xml": read_xml_records,
        "archive": _import_archive,
    }
    if format not in importers:
        raise ValueError(f"cannot import {format!r}; choose from {sorted(importers)}")
    has_schema = {"columns", "members"} & set(options) or isinstance(
        options.get("widths"), Mapping
    )
    if not has_schema and format != "lines":
        return _import_with_inferred_schema(
            files, "delimited" if format == "csv" else format, **options
        )
    rows, rejected = map(materialize, importers[format](files, **options))
    readable_files = files.select("file_name").join(rejected, "file_name", "left_anti")
    return Datasets([(readable_files, rows)], rejected)


def _import_with_inferred_schema(
    files: DataFrame, format: str, guess_types: bool = False, **options
) -> Datasets:
    records, rejected = discover_records(files, format, **options)
    record_counts = records.groupBy("file_name").agg(
        count_if(size("names") > 0).alias("records")
    )
    files_without_columns = record_counts.filter("records = 0").select(
        "file_name", lit("no_columns")
    )
    return Datasets(
        group_by_layout(records, guess_types), rejected.union(files_without_columns)
    )


def _find_unreadable_files(
    files: DataFrame, records: Column | None = None
) -> DataFrame:
    reason = rejection_reason(lit(False) if records is None else records.isNull())
    return decode_files(files).select("file_name", reason.alias("reason")).dropna()


def _import_csv(
    files: DataFrame, columns: Sequence[str], separator: str = ","
) -> ValidationResult:
    rejected = _find_unreadable_files(files, split_records_strict("text", separator))
    return ValidationResult(read_by_header(files, columns, separator), rejected)


def _import_delimited(
    files: DataFrame,
    columns: Sequence[str],
    separator: str = ",",
    quoted: bool = True,
    **options,
) -> ValidationResult:
    line_options = LineOptions(**{"header_lines": 1, **options})
    lines = (
        read_file_records(files, separator, line_options.ignore_lines)
        if quoted
        else read_file_lines(files)
    )
    records = (
        split_records_strict("text", separator, line_options.ignore_lines)
        if quoted
        else None
    )
    rows = read_delimited(lines, columns, separator, quoted, line_options)
    return ValidationResult(rows, _find_unreadable_files(files, records))


def _import_fixed_width(
    files: DataFrame, widths: Mapping[str, int], **options
) -> ValidationResult:
    rows = read_fixed_width(read_file_lines(files), widths, LineOptions(**options))
    return ValidationResult(rows, _find_unreadable_files(files))


def _import_lines(
    files: DataFrame, lines_per_row: int = 1, **options
) -> ValidationResult:
    rows = read_lines(read_file_lines(files), lines_per_row, LineOptions(**options))
    return ValidationResult(rows, _find_unreadable_files(files))


def _import_archive(files: DataFrame, **options) -> ValidationResult:
    member_rows, rejected = read_archives(files, **options)
    numbered = number_rows(
        materialize(member_rows), ["file_name"], ["member", "line_no"], "row_no"
    )
    return ValidationResult(
        move_column(numbered.drop("line_no"), "row_no", 1), rejected
    )
