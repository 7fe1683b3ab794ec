"""Import *files* without a declared schema by inferring column names and types per file.

Every format is first parsed into *records*: ``file_name``, ``record_no``, and the arrays ``names``
and ``cells``. A file with no records produces one row with a null ``record_no`` to keep its header.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    format_string,
    get,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tallyline.functions.delimited import split_fields, split_lines, split_plain
from tallyline.functions.text import infer_cell_type, is_blank, null_if_empty
from tallyline.functions.values import literal_array
from tallyline.operators.columns import compute_once
from tallyline.operators.constraints import ValidationResult
from tallyline.operators.skew import join_lookup
from tallyline.session import materialize, new_scratch_folder
from tallyline.sources.csv_files import split_records_strict
from tallyline.sources.documents import document_records
from tallyline.sources.files import decode_files, ordinal, rejection_reason
from tallyline.sources.lines import LineOptions, cut_to_widths

# SQL type for each kind of cell, ordered from narrowest to widest.
_SQL_TYPES_BY_KIND = {"integer": "bigint", "decimal": "double", "text": "string"}


def discover_records(
    files: DataFrame, format: str, **options: object
) -> ValidationResult:
    """Parse files into *records*, rejecting unreadable files with a ``reason``.

    ==========  ===================================  ==========================================
    ``format``  options                              names
    ==========  ===================================  ==========================================
    delimited   ``separator``, ``quoted``, lines     the first header line, or ``Column 1``, ...
    fixed       ``widths``, lines                    as above, but no header by default
    json, xml   ``record_path``                      members or child elements
    ==========  ===================================  ==========================================

    "lines" refers to the ``LineOptions`` fields ``ignore_lines``, ``header_lines`` and
    ``skip_lines``. Extra fields, attributes and nested values are ignored.
    """
    readers = {
        "delimited": _parse_delimited,
        "fixed": _parse_fixed_width,
        "json": partial(document_records, format="json"),
        "xml": partial(document_records, format="xml"),
    }
    if format not in readers:
        raise ValueError(
            f"cannot find the columns of {format!r}; choose from {sorted(readers)}"
        )
    records = materialize(readers[format](decode_files(files), **options))
    return ValidationResult(
        records.filter("reason IS NULL").select(
            "file_name", "record_no", "names", "cells"
        ),
        records.filter("reason IS NOT NULL").select("file_name", "reason"),
    )


def to_typed_cells(records: DataFrame) -> DataFrame:
    """Unpivot to one row per non-blank cell, filling the value column for its ``column_type``.

    The type is inferred per file and column as the narrowest of ``bigint``, ``double`` and
    ``string`` that fits every value. For duplicate column names, the first occurrence is used.
    """
    is_first = array_position("names", col("column_name")) == col("index") + 1
    cells = _cells(records).filter(~is_blank("cell") & is_first)
    cells = cells.select("file_name", "record_no", "column_name", "cell")
    types = cells.groupBy("file_name", "column_name").agg(
        _narrowest_type().alias("column_type")
    )
    value_cols = [
        when(col("column_type") == dtype, col("cell").try_cast(dtype)).alias(
            f"{dtype}_value"
        )
        for dtype in _SQL_TYPES_BY_KIND.values()
    ]
    typed_cells = join_lookup(cells, types, ["file_name", "column_name"])
    return typed_cells.select(
        "file_name", "record_no", "column_name", "column_type", *value_cols
    )


def group_by_layout(
    records: DataFrame, infer_types: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Group files by column layout and yield each group's file names and a table of its rows.

    The table has ``file_name``, ``record_no`` and the source columns in their original order. Empty
    cells are null. Empty names and duplicate names (case-insensitive) are numbered.
    """
    first_record = F.min("record_no").alias("record_no")
    headers = records.groupBy("file_name", "names").agg(
        first_record, array().alias("cells")
    )
    cells = _cells(records if infer_types else headers)
    # Headers may contain duplicate names, so identify a column by name and occurrence index.
    preceding = F.slice("names", 1, col("index"))
    occurrence = (
        col("index") - size(array_remove(preceding, col("column_name")))
    ).alias("nth")
    dtype = _narrowest_type() if infer_types else lit("string")
    columns = cells.groupBy("file_name", "column_name", occurrence).agg(
        F.min(struct("record_no", "index")).alias("first"), dtype.alias("kind")
    )
    column = struct("column_name", when(col("nth") > 0, col("first.index")), "kind")
    layout = sort_array(collect_list(struct("first", column.alias("column"))))["column"]
    layouts = columns.groupBy("file_name").agg(layout.alias("columns"))
    layouts = materialize(layouts.withColumn("layout", md5(to_json("columns"))))

    # Partition by layout so that each table scans only its own rows.
    spark = records.sparkSession
    folder = new_scratch_folder(records.sparkSession, "layouts")
    rows = join_lookup(
        records.dropna(subset="record_no"), layouts.drop("columns"), ["file_name"]
    )
    rows.write.partitionBy("layout").parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    for layout, columns in (
        layouts.select("layout", "columns").distinct().toLocalIterator()
    ):
        in_layout = col("layout") == layout
        yield layouts.filter(in_layout).select("file_name"), _records_to_table(
            rows.filter(in_layout), columns
        )


def _parse_delimited(
    texts: DataFrame, separator: str = ",", quoted: bool = True, **lines: int
) -> DataFrame:
    options = LineOptions(**{"header_lines": 1, **lines})
    if quoted:
        records = split_records_strict("text", separator, options.ignore_lines)
        return _parse_line_records(
            texts, records, partial(split_fields, separator=separator), options
        )
    return _parse_line_records(
        texts,
        _lines_after_preamble(options),
        partial(split_plain, separator=separator),
        options,
    )


def _parse_fixed_width(
    texts: DataFrame, widths: Sequence[int], **lines: int
) -> DataFrame:
    options = LineOptions(**lines)
    return _parse_line_records(
        texts,
        _lines_after_preamble(options),
        partial(cut_to_widths, widths=widths),
        options,
    )


def _lines_after_preamble(options: LineOptions) -> Column:
    return _skip_lines(split_lines("text"), options.ignore_lines)


def _skip_lines(lines: Column, skip_count: int) -> Column:
    return F.filter(lines, lambda _, index: index >= skip_count)


def _parse_line_records(
    texts: DataFrame,
    lines: Column,
    tokenize: Callable[[Column], Column],
    options: LineOptions,
) -> DataFrame:
    """Parse the ``lines`` after each preamble into records; null ``lines`` marks an invalid file."""
    data_lines = _skip_lines(col("lines"), options.header_lines + options.skip_lines)
    lines_df = compute_once(texts, lines=lines)
    header = tokenize(get("lines", 0))
    reason = rejection_reason(col("lines").isNull())
    rows = compute_once(lines_df, header=header, reason=reason).select(
        "file_name",
        "header",
        "reason",
        posexplode_outer(data_lines).alias("index", "line"),
    )
    default_names = transform(
        "cells", lambda _, index: format_string("Column %d", index + 1)
    )
    return compute_once(rows, cells=tokenize(col("line"))).select(
        "file_name",
        ordinal("index").alias("record_no"),
        (col("header") if options.header_lines else default_names).alias("names"),
        "cells",
        "reason",
    )


def _cells(records: DataFrame) -> DataFrame:
    exploded = records.select("*", posexplode("names").alias("index", "column_name"))
    return exploded.withColumn("cell", get("cells", col("index")))


def _narrowest_type() -> Column:
    max_rank = F.max(
        array_position(
            literal_array(_SQL_TYPES_BY_KIND, "string"), infer_cell_type("cell")
        )
    )
    return get(
        literal_array(["string", *_SQL_TYPES_BY_KIND.values()], "string"),
        max_rank.cast("int"),
    )


def _records_to_table(
    records: DataFrame, columns: Sequence[tuple[str, int | None, str]]
) -> DataFrame:
    used_names = {"_dataset", "_position"}
    names = []
    cells = []
    for column_no, (header_name, index, dtype) in enumerate(columns, 1):
        base_name = header_name or f"Column {column_no}"
        candidates = (
            base_name if suffix == 1 else f"{base_name} {suffix}" for suffix in count(1)
        )
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(names[-1].lower())
        if index is None:
            index = (
                array_position("names", lit(header_name).cast("string")).cast("int") - 1
            )
        cells.append(null_if_empty(get("cells", index)).try_cast(dtype))
    return records.select("file_name", "record_no", *cells).toDF(
        "file_name", "record_no", *names
    )
