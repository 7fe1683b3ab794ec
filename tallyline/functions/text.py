"""Column expressions for parsing and formatting strings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    trim,
    try_validate_utf8,
    when,
)

from tallyline.functions.values import ColumnOrName, as_column, quote_name

# Accepted numeric formats. Spark's casts alone would also accept "1e3", "NaN" and tab padding.
COUNT_PATTERN = r"\A *[+-]?[0-9]+ *\z"
COORDINATE_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+\.[0-9]+ *\z"

# HTML special characters. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

_PLACEHOLDER = re.compile(r"\$\{([^}]+)\}")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return empty_if_null(trim(text)) == ""


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer with optional sign and space padding. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(COUNT_PATTERN), text.try_cast("int"))


def parse_latitude(text: ColumnOrName) -> Column:
    """Parse a plain decimal in [-90, 90]. Return null if invalid."""
    return _parse_degrees(as_column(text), 90)


def parse_longitude(text: ColumnOrName) -> Column:
    """Parse a plain decimal in [-180, 180]. Return null if invalid."""
    return _parse_degrees(as_column(text), 180)


def infer_cell_type(text: ColumnOrName) -> Column:
    """Classify a raw cell as ``blank``, ``integer``, ``decimal`` or ``text``."""
    text = as_column(text)
    return (
        when(is_blank(text), "blank")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(text.rlike(DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )


def decode_text(content: ColumnOrName, charset: ColumnOrName) -> Column:
    """Decode bytes using each row's charset (UTF-8 or ISO-8859-1). Return null on failure."""
    charset = as_column(charset)
    return when(
        charset.rlike(r"(?i)\AUTF-8\z"),
        try_validate_utf8(as_column(content).cast("string")),
    ).when(charset.rlike(r"(?i)\AISO-8859-1\z"), decode(content, "ISO-8859-1"))


def build_lookup_key(columns: Sequence[ColumnOrName], separator: str = "|") -> Column:
    """Concatenate columns into a composite key, treating null as ``''``.

    Separators within values are escaped to prevent key collisions.
    """
    escapes = {"\\": "\\\\", separator: "\\" + separator}
    parts = [
        _replace_all(empty_if_null(as_column(c).cast("string")), escapes)
        for c in columns
    ]
    return concat_ws(separator, *parts)


def format_text(template: str, values: Mapping[str, Column] | None = None) -> Column:
    """Substitute each ``${name}`` from ``values``, falling back to the column of that name.

    Nulls render as empty strings.
    """
    values = values or {}
    parts = []
    for index, token in enumerate(_PLACEHOLDER.split(template)):
        if index % 2 == 0:
            parts.append(lit(token))
        else:
            value = values[token] if token in values else col(quote_name(token))
            parts.append(value.cast("string"))
    return concat_ws("", *parts)


def html_escape(value: ColumnOrName) -> Column:
    """Escape a value for use in an HTML element or a double-quoted attribute."""
    return _replace_all(as_column(value).cast("string"), HTML_ENTITIES)


def file_stem(path: ColumnOrName, keep_extension: bool = False) -> Column:
    """Return the basename of a path, removing its last extension by default."""
    name = substring_index(path, "/", -1)
    return name if keep_extension else strip_extension(name)


def strip_extension(name: ColumnOrName) -> Column:
    """Remove the last extension from a file name."""
    return regexp_replace(name, r"\.[^./]*\z", "")


def _parse_degrees(text: Column, limit: int) -> Column:
    degrees = text.try_cast("double")
    return when(text.rlike(COORDINATE_PATTERN) & (F.abs(degrees) <= limit), degrees)


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
