"""Column expressions for strict CSV parsing and formatting.

Spark's CSV reader silently repairs stray quotes and pads short rows. Validation needs to detect
those errors, so these functions accept a field only if it contains no separators or quotes, or is
quoted with any inner quotes doubled. All regex repetition is possessive, which keeps matching
linear and avoids stack overflows on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from tallyline.functions.values import ColumnOrName, as_column

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = f'"{_QUOTED_TEXT}"'


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF. A trailing newline does not produce an extra line."""
    lines = split(_ensure_trailing_newline(as_column(text)), r"\r?\n")
    return F.slice(lines, 1, size(lines) - 1)


def split_plain(line: ColumnOrName, separator: str) -> Column:
    """Split a line on ``separator``, treating quotes as literal characters."""
    return split(line, _escape_regex(separator))


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, preserving newlines inside quoted fields."""
    record_pattern = r'\G((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)\r?\n'
    return regexp_extract_all(
        _ensure_trailing_newline(as_column(text)), lit(record_pattern), 1
    )


def is_well_formed(text: ColumnOrName, separator: str = ",") -> Column:
    """Check whether the entire text, which may contain multiple records, is strict CSV."""
    sep_pattern = _escape_regex(separator)
    field = rf'(?>{_QUOTED_FIELD}|[^"\n{sep_pattern}]*+)'
    return as_column(text).rlike(rf"\A{field}(?:(?:{sep_pattern}|\r?\n){field})*+\z")


def opens_quote(line: ColumnOrName, separator: str = ",") -> Column:
    """Check whether a line is a valid record start that ends inside a quoted field."""
    sep_pattern = _escape_regex(separator)
    line = as_column(line)
    pattern = rf'\A(?:(?>{_QUOTED_FIELD}|[^"{sep_pattern}]*+){sep_pattern})*+"{_QUOTED_TEXT}\z'
    return line.contains('"') & line.rlike(pattern)


def closes_quote(line: ColumnOrName, separator: str = ",") -> Column:
    """Check whether a line can close an open quoted field and complete the record."""
    sep_pattern = _escape_regex(separator)
    line = as_column(line)
    pattern = rf'\A{_QUOTED_TEXT}"(?:{sep_pattern}(?>{_QUOTED_FIELD}|[^"{sep_pattern}]*+))*+\r?\z'
    return line.contains('"') & line.rlike(pattern)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_raw_fields(record: ColumnOrName, separator: str = ",") -> Column:
    """Split a record into fields without unquoting them. Return null if it is malformed."""
    record = as_column(record)
    sep_pattern = _escape_regex(separator)
    field = f'(?>{_QUOTED_FIELD}|[^"{sep_pattern}]*+)'
    terminated_record = concat(record, lit(separator))
    return when(~record.contains('"'), split_plain(record, separator)).when(
        record.rlike(rf"\A{field}(?:{sep_pattern}{field})*+\z"),
        regexp_extract_all(terminated_record, lit(rf"\G({field}){sep_pattern}"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_raw_fields``."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(record: ColumnOrName, separator: str = ",") -> Column:
    """Split a record into unquoted values. Return null if it is malformed."""
    unquoted = transform(split_raw_fields(record, separator), unquote)
    return when(as_column(record).contains('"'), unquoted).otherwise(
        split_plain(record, separator)
    )


def join_fields(values: list[ColumnOrName], separator: str = ",") -> Column:
    """Format a CSV record, leaving nulls empty and quoting only empty or CSV-unsafe strings."""
    needs_quotes_pattern = rf'\A\z|["\r\n{_escape_regex(separator)}]'
    quote = lit('"')
    fields = []
    for value in values:
        text = as_column(value).cast("string")
        quoted = concat(quote, replace(text, quote, lit('""')), quote)
        fields.append(
            coalesce(when(text.rlike(needs_quotes_pattern), quoted), text, lit(""))
        )
    return concat_ws(separator, *fields)


def _ensure_trailing_newline(text: Column) -> Column:
    # Append CRLF, since a bare LF would make a trailing CR in the data part of the line terminator.
    return when((text == "") | text.endswith("\n"), text).otherwise(
        concat(text, lit("\r\n"))
    )


def _escape_regex(separator: str) -> str:
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(
            f"a separator is one character, and no quote or line end: {separator!r}"
        )
    return "\\" + separator if separator in r"\.[]{}()*+-?^$|&" else separator
