"""Templates for rendering rows as text files."""

from __future__ import annotations

import csv
import html
import io
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from tallyline.functions.delimited import join_fields
from tallyline.functions.documents import json_encode
from tallyline.functions.text import empty_if_null, format_text, html_escape
from tallyline.functions.values import quote_name


@dataclass(frozen=True)
class Template:
    """A text file layout: ``prefix``, rows joined by ``separator``, then ``suffix``.

    ``row`` is the expression that renders a row. Null results are skipped and add no separator.
    """

    row: Column
    prefix: str = ""
    separator: str = ""
    suffix: str = ""

    @classmethod
    def of_lines(
        cls, line: Column, first: str | None = None, last: str | None = None
    ) -> Template:
        """Build a line-per-row template with optional header (``first``) and footer (``last``)."""
        prefix, suffix = ("" if text is None else f"{text}\n" for text in (first, last))
        return cls(concat(line, lit("\n")), prefix, suffix=suffix)


def delimited_lines(columns: Sequence[str], separator: str = ",") -> Template:
    """Build a CSV or TSV template with a header row of column names."""
    header = io.StringIO()
    csv.writer(header, delimiter=separator).writerow(columns)
    record = join_fields([quote_name(name) for name in columns], separator)
    return Template.of_lines(record, first=header.getvalue().removesuffix("\r\n"))


def json_cells(columns: Sequence[str], row: str, **framing: str) -> Template:
    """Build a template that replaces each ``${column}`` in ``row`` with its JSON-encoded value."""
    encoded_cols = {name: json_encode(quote_name(name)) for name in columns}
    return Template(format_text(row, encoded_cols), **framing)


def html_table(columns: Sequence[str]) -> Template:
    """Build a template for an HTML page containing one table with a header row of column names."""
    cells = [
        concat(lit("<td>"), empty_if_null(html_escape(quote_name(name))), lit("</td>"))
        for name in columns
    ]
    header_cells = "".join(f"<th>{html.escape(name)}</th>" for name in columns)
    preamble = '<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>Export</title></head><body>'
    return Template(
        row=concat(lit("<tr>"), *cells, lit("</tr>")),
        prefix=f"{preamble}\n<table>\n<tr>{header_cells}</tr>\n",
        separator="\n",
        suffix="\n</table>\n</body></html>\n",
    )


def build_template(columns: Sequence[str], format: str, **options: str) -> Template:
    """Build a template for the ``csv``, ``tsv``, ``html``, ``json`` or ``txt`` format.

    ``json`` and ``txt`` take a ``row`` with ``${column}`` placeholders and an optional ``prefix``,
    ``separator`` and ``suffix``. ``json`` encodes the values, while ``txt`` inserts them as is.
    """
    builders = {
        "csv": delimited_lines,
        "tsv": partial(delimited_lines, separator="\t"),
        "html": html_table,
        "json": json_cells,
        "txt": lambda _, row, **framing: Template(format_text(row), **framing),
    }
    if format not in builders:
        raise ValueError(f"cannot export {format!r}; choose from {sorted(builders)}")
    return builders[format](columns, **options)
