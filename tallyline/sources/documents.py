"""Importers for the records in JSON or XML *files* (see ``files``).

Both return the records, with ``file_name`` and ``record_no``, and the rejected files. A file is
loaded only if the entire document is valid, so a truncated upload is never partially loaded.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, pandas_udf, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.functions.documents import (
    json_boolean,
    parse_json_document,
    json_elements,
    json_field,
    json_integer,
    json_number,
    json_path,
)
from tallyline.functions.text import null_if_empty
from tallyline.functions.values import quote_name
from tallyline.operators.columns import cast_columns, compute_once
from tallyline.operators.constraints import ValidationResult
from tallyline.session import materialize
from tallyline.sources.files import decode_files, ordinal, rejection_reason

_JSON_READERS = {
    "string": json_field,
    "int": json_integer,
    "double": json_number,
    "boolean": json_boolean,
}
_DOCUMENT_RECORD_SCHEMA = """
    file_name string, record_no bigint,
    names array<string>, kinds array<string>, cells array<string>, reason string
"""
_RECORDS_PER_BATCH = 1000


def read_json_records(
    files: DataFrame,
    record_path: Sequence[str],
    members: Mapping[str, str],
    trim: bool = False,
    keep_empty: bool = True,
) -> ValidationResult:
    """Read one row per element of the JSON array at ``record_path``, a sequence of member names.

    ``members`` maps each member to extract to ``string``, ``int``, ``double`` or ``boolean``;
    values of another JSON type become null. ``trim`` strips leading and trailing spaces from
    strings, and empty strings become null unless ``keep_empty`` is set.

    Spark's parser treats very large documents, strings and numbers as invalid JSON, so any file
    it fails to parse falls back to ``document_records``, which has no such limits.
    """
    parse_failed = col("document").isNull()
    parsed = compute_once(
        decode_files(files), document=parse_json_document("text")
    ).select(
        "file_name",
        json_elements("document", json_path(*record_path)).alias("records"),
        parse_failed.alias("refused"),
        when(parse_failed, col("text")).alias("text"),
    )
    parsed = materialize(parsed)
    cells = [
        _JSON_READERS[dtype]("record", json_path(name))
        for name, dtype in members.items()
    ]
    reparsed = materialize(
        document_records(parsed.filter("refused"), record_path, "json")
    )
    fallback_rows = reparsed.filter("record_no IS NOT NULL").select(
        "file_name",
        "record_no",
        *[_get_typed_member(name, dtype) for name, dtype in members.items()],
    )
    rows = _explode_records(parsed, members, cells).union(fallback_rows)
    return ValidationResult(
        _clean_rows(rows, members, trim, keep_empty), _rejected(reparsed)
    )


def read_xml_records(
    files: DataFrame,
    record_path: Sequence[str],
    members: Mapping[str, str],
    trim: bool = False,
    keep_empty: bool = True,
) -> ValidationResult:
    """Read one row per XML element at ``record_path``, which starts with the root element name.

    ``members`` maps each child element to extract to a Spark type. The first occurrence is used,
    and missing elements are null. ``trim`` and ``keep_empty`` behave as in ``read_json_records``.

    Spark's XML source matches a tag at any depth and keeps the records before a syntax error, so
    each file is instead parsed on the executors with the standard library.
    """
    root_name, *child_path = record_path

    def parse_xml(text: str | None) -> list[list[str | None]] | None:
        try:
            root = ElementTree.fromstring(text or "")
        except ElementTree.ParseError:
            return None
        records = (
            root.findall("/".join([".", *child_path])) if root.tag == root_name else []
        )
        children = ([record.find(name) for name in members] for record in records)
        return [
            [None if c is None else "".join(c.itertext()) for c in row]
            for row in children
        ]

    @pandas_udf("array<array<string>>")
    def parse_xml_udf(texts: pd.Series) -> pd.Series:
        return texts.map(parse_xml)

    parsed = (
        decode_files(files)
        .withColumn("records", parse_xml_udf("text"))
        .select(
            "file_name",
            "records",
            rejection_reason(col("records").isNull()).alias("reason"),
        )
    )
    parsed = materialize(parsed)
    cells = [get("record", index) for index in range(len(members))]
    rows = _clean_rows(
        _explode_records(parsed, members, cells), members, trim, keep_empty
    )
    return ValidationResult(cast_columns(rows, members), _rejected(parsed))


def document_records(
    texts: DataFrame, record_path: Sequence[str], format: str
) -> DataFrame:
    """Parse ``json`` or ``xml`` text from ``decode_files`` into records, without a declared schema.

    Each row has ``file_name``, ``record_no``, and the members' ``names``, ``kinds`` and ``cells``.
    A cell holds the raw value, or null for a nested value. A file with no records produces one row
    with null record fields, and a ``reason`` if the file is unreadable.
    """
    schema = StructType.fromDDL(_DOCUMENT_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    def sanitize_utf8(text: str) -> str:
        return text.encode(errors="replace").decode()

    def json_to_cell(value: object) -> tuple:
        if isinstance(value, str):
            return "string", sanitize_utf8(value)
        if isinstance(value, bool):
            return "boolean", json.dumps(value)
        return value if isinstance(value, tuple) else (None, None)

    def parse_json(text: str) -> Iterator[dict]:
        node = json.loads(
            text,
            parse_int=lambda literal: ("int", literal),
            parse_float=lambda literal: ("double", literal),
            parse_constant=reject_constant,
        )
        for name in record_path:
            node = node.get(name) if isinstance(node, dict) else None
        items = node if isinstance(node, list) else []
        objects = (item if isinstance(item, dict) else {} for item in items)
        return (
            {sanitize_utf8(name): json_to_cell(obj[name]) for name in obj}
            for obj in objects
        )

    def extract_xml_members(record: ElementTree.Element) -> dict:
        members = {}
        for child in record:
            members.setdefault(
                child.tag, ("string", None if len(child) else child.text)
            )
        return members

    def parse_xml(text: str) -> Iterator[dict]:
        root, (root_name, *child_path) = ElementTree.fromstring(text), record_path
        elements = (
            root.findall("/".join([".", *child_path])) if root.tag == root_name else []
        )
        return map(extract_xml_members, elements)

    parse = {"json": parse_json, "xml": parse_xml}[format]

    def iter_rows(file_name: str, text: str | None) -> Iterator[dict]:
        records, reason, record_no = [], "undecodable", 0
        try:
            if text is not None:
                records, reason = parse(text), None
        except (ValueError, ElementTree.ParseError):
            reason = "malformed"
        except RecursionError:
            reason = "nested_too_deeply"
        for record_no, members in enumerate(records, 1):
            kinds, cells = zip(*members.values()) if members else ((), ())
            yield dict(
                zip(
                    arrow_schema.names,
                    (file_name, record_no, list(members), kinds, cells),
                )
            )
        if not record_no:
            yield {"file_name": file_name, "reason": reason}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in iter_rows(**file)
        )
        for chunk in batched(rows, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return texts.select("file_name", "text").mapInArrow(parse_batches, schema)


def _get_typed_member(name: str, dtype: str) -> Column:
    """Extract a member from a ``document_records`` row, or null if its JSON type does not match."""
    index = array_position("names", name).cast("int") - 1
    allowed_types = ["int", "double"] if dtype == "double" else [dtype]
    return when(
        get("kinds", index).isin(allowed_types), get("cells", index).try_cast(dtype)
    )


def _explode_records(
    parsed: DataFrame, members: Mapping[str, str], cells: list[Column]
) -> DataFrame:
    return parsed.select(
        "file_name", posexplode("records").alias("index", "record")
    ).select(
        "file_name",
        ordinal("index").alias("record_no"),
        *[cell.alias(name) for cell, name in zip(cells, members)],
    )


def _clean_rows(
    rows: DataFrame, members: Mapping[str, str], trim: bool, keep_empty: bool
) -> DataFrame:
    string_cols = [name for name, dtype in members.items() if dtype == "string"]
    if trim:
        rows = rows.withColumns(
            {name: F.trim(quote_name(name)) for name in string_cols}
        )
    if not keep_empty:
        rows = rows.withColumns(
            {name: null_if_empty(quote_name(name)) for name in string_cols}
        )
    return rows


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select("file_name", "reason")
