"""Wide-format sheets: one per metric, with a row per place and a cumulative total column per day.

A *sheet* has the ordering column ``row_pos``, the place and its coordinates, and day columns named
like ``d_1_22_20``. All columns except ``row_pos`` are raw strings. A sheet read from CSV also has
``ragged``, the text of any row that could not be split into fields.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyline.model import METRICS, PLACE, POINT
from tallyline.session import materialize
from tallyline.sources.csv_parts import RAGGED, read_csv_parts
from tallyline.sources.tables import load_table

SHEET_TABLES = {metric: f"wide_{metric}" for metric in METRICS}

_DAY_COLUMN_PATTERN = re.compile(r"d_(\d\d?)_(\d\d?)_(\d\d)")


def format_day_header(day: date) -> str:
    """Format a date as a sheet file's column header: ``M/d/yy``."""
    return f"{day.month}/{day.day}/{day.year % 100:02}"


def parse_day_columns(sheet: DataFrame) -> dict[str, date]:
    """Map each day column of a sheet to its date, in column order."""
    matches = filter(None, map(_DAY_COLUMN_PATTERN.fullmatch, sheet.columns))
    days = {m[0]: date(2000 + int(m[3]), int(m[1]), int(m[2])) for m in matches}
    if len(set(days.values())) < len(days):
        raise ValueError(f"a sheet has two columns for one day: {list(days)}")
    return days


def load_sheets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the sheet for each metric from a folder of Parquet tables."""
    return {
        metric: load_table(spark, folder, name) for metric, name in SHEET_TABLES.items()
    }


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet from a CSV file, or from a folder of part files that each have a header.

    The first four columns are the place and its coordinates, regardless of their names. All other
    headers must be dates, so new days need no code change. Each part file is parsed using its own
    header, quoted fields may span lines, and ragged rows keep their position.
    """
    leading_cols = (*PLACE, *POINT)

    def normalize_headers(headers: list[str]) -> list[str]:
        day_cols = [
            "d_" + header.replace("/", "_") for header in headers[len(leading_cols) :]
        ]
        distinct_day_cols = set(filter(_DAY_COLUMN_PATTERN.fullmatch, day_cols))
        if len(headers) != len(leading_cols) + len(distinct_day_cols):
            raise ValueError(
                f"{path} needs place, point and distinct M/d/yy headings: {headers}"
            )
        return [*leading_cols, *day_cols]

    return materialize(read_csv_parts(spark, path, normalize_headers))


def ensure_ragged_column(sheet: DataFrame) -> DataFrame:
    """Add a null ``ragged`` column if the sheet does not have one."""
    if RAGGED in sheet.columns:
        return sheet
    return sheet.withColumn(RAGGED, lit(None).cast("string"))
