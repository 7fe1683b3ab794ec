"""Strict reader for a CSV table of any size: one file, or a folder of part files with headers.

Spark's reader either splits records at quoted newlines or reads each file in a single task. This
reader scans lines in parallel and finds multiline records by shuffling only the few lines that
open or close a quoted field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    map_from_arrays,
    min_by,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyline.functions.delimited import (
    closes_quote,
    opens_quote,
    split_fields,
    strip_carriage_return,
)
from tallyline.functions.text import empty_if_null
from tallyline.functions.values import literal_array, quote_name
from tallyline.operators.columns import compute_once
from tallyline.operators.ordering import GroupWindows, apply_over_groups, number_rows
from tallyline.operators.skew import Lookup
from tallyline.session import materialize
from tallyline.sources.files import number_scanned_rows, scan_text
from tallyline.sources.lines import BYTE_ORDER_MARK

RAGGED = "ragged"


def read_csv_parts(
    spark: SparkSession,
    path: str,
    name_columns: Callable[[list[str]], Sequence[str]] = list,
    separator: str = ",",
) -> DataFrame:
    """Read CSV parts as the sort key ``row_pos``, a string column per header name, and ``ragged``.

    Each part is parsed using its own header, which ``name_columns`` converts to column names.
    Empty fields and columns missing from a part are null, and empty lines are skipped. A record
    that is malformed, undecodable or has a different field count than its header keeps its
    position, with null data columns and its raw text in ``ragged``.
    """
    lines = _read_numbered_lines(spark, path)
    records, headers = _with_headers(lines, separator)
    if headers.summary["open_quotes"]:
        records, headers = _with_headers(
            _merge_multiline_records(lines, separator), separator
        )
    layouts = {row["layout"]: row["header"] for row in headers.summary["distinct"]}
    if not layouts or not all(layouts.values()):
        raise ValueError(f"{path} has no header, or a malformed one")
    schemas = [list(name_columns(header)) for header in layouts.values()]
    columns = list(dict.fromkeys(name for names in schemas for name in names))
    indices = [
        [names.index(col) if col in names else -1 for col in columns]
        for names in schemas
    ]

    indices_by_layout = map_from_arrays(
        literal_array(layouts, "bigint"), literal_array(indices, "array<int>")
    )
    data_records = headers.join(records).filter("row_pos > header_at")
    width_matches = array_size("fields") == F.col("width")
    parsed = compute_once(data_records, fields=split_fields("line", separator))
    mapped = parsed.withColumn(
        "places", when(width_matches, indices_by_layout[F.col("layout")])
    )
    ragged_text = when(F.col("places").isNull(), empty_if_null("line"))
    cells = [
        f"nullif(get(fields, places[{index}]), '') AS {quote_name(name)}"
        for index, name in enumerate(columns)
    ]
    return mapped.withColumn(RAGGED, ragged_text).selectExpr("row_pos", *cells, RAGGED)


def scan_records(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Return the raw text of every record as ``line``, headers included, in no particular order."""
    records = _merge_multiline_records(_read_numbered_lines(spark, path), separator)
    return records.select(strip_carriage_return(F.col("line")).alias("line"))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    scan = scan_text(spark.read, path, keep_carriage_returns=True)
    lines = number_scanned_rows(scan.withColumn("part", xxhash64("_path")), "row_pos")
    return lines.select("part", "row_pos", "line")


def _with_headers(records: DataFrame, separator: str) -> tuple[DataFrame, Lookup]:
    """Return the non-empty records and a lookup of each part's header and open-quote count."""
    records = records.withColumn("line", strip_carriage_return(F.col("line")))
    records = records.filter("NOT line <=> ''")
    first_line = regexp_replace(min_by("line", "row_pos"), rf"\A{BYTE_ORDER_MARK}", "")
    headers = records.groupBy("part").agg(
        F.min("row_pos").alias("header_at"),
        coalesce(split_fields(first_line, separator), array()).alias("header"),
        count_if(opens_quote("line", separator)).alias("open_quotes"),
    )
    headers = headers.withColumns(
        {"layout": xxhash64("header"), "width": size("header")}
    )
    layouts = sort_array(collect_set(struct("header", "layout")))
    return records, Lookup(
        headers, ["part"], distinct=layouts, open_quotes=F.sum("open_quotes")
    )


def _merge_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Merge each multiline record into one ``line``, keeping the ``row_pos`` of its first line."""
    flags = {
        "opens": opens_quote("line", separator),
        "closes": closes_quote("line", separator),
    }
    boundaries = materialize(
        lines.withColumns(flags).filter("opens OR closes").drop("line")
    )
    span_lookup = Lookup(_find_multiline_spans(boundaries), ["row_pos"])
    sorted_lines = sort_array(collect_list(struct("row_pos", "line")))["line"]
    record_text = when(count("line") == count("*"), array_join(sorted_lines, "\n"))
    merged = span_lookup.join(lines).groupBy("part", "first_pos").agg(record_text)
    return span_lookup.join(lines, "left_anti").select(*lines.columns).union(merged)


def _find_multiline_spans(boundaries: DataFrame) -> DataFrame:
    """Map the ``row_pos`` of each line in a multiline record to that record's ``first_pos``.

    A line that opens a quote is paired with the next boundary line if that line can close it, so
    an unmatched quote invalidates only its own line. Some lines can both close and open a quote;
    a chain of these is split into consecutive, non-overlapping pairs.
    """

    def assign_chain_ids(rows: DataFrame, windows: GroupWindows) -> DataFrame:
        lagged = windows.neighbour(rows, F.col("opens"), "after_opening", after=False)
        is_chain_start = expr("int(NOT (closes AND coalesce(after_opening, false)))")
        return windows.running_total(lagged, is_chain_start, "chain")

    chained = materialize(
        apply_over_groups(boundaries, ["part"], ["row_pos"], assign_chain_ids)
    )
    numbered = number_rows(chained, ["part", "chain"], ["row_pos"], "link")
    spans = numbered.groupBy("part", "chain", ceil(F.col("link") / 2)).agg(
        F.min("row_pos").alias("first_pos"), F.max("row_pos").alias("last_pos")
    )
    positions = explode(sequence("first_pos", "last_pos"))
    return spans.select(positions.alias("row_pos"), "first_pos")
