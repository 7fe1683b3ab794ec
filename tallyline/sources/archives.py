"""Importer for the CSV members of zip and tar.gz archives, given as *files* (see ``files``)."""

from __future__ import annotations

import gzip
import io
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    get,
    lit,
    lower,
    posexplode,
)

from tallyline.functions.delimited import split_raw_fields, split_lines
from tallyline.functions.text import null_if_empty
from tallyline.operators.columns import compute_once
from tallyline.operators.constraints import ValidationResult
from tallyline.session import materialize
from tallyline.sources.lines import field_at, with_checked_fields

# Raised by the standard library for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_BLOCK_SCHEMA = (
    "file_name string, member string, header string, first_line_no bigint, text string"
)


def unpack_archives(
    files: DataFrame,
    suffix: str = "",
    is_zip: Column | None = None,
    block_bytes: int = 2**20,
) -> ValidationResult:
    """Extract each UTF-8 ``member`` whose path ends in ``suffix`` as ``text`` blocks of full lines.

    Each block includes ``file_name``, its ``first_line_no`` and the member's ``header`` line.
    ``is_zip`` distinguishes zip from tar.gz and defaults to checking the file extension. If member
    paths are duplicated, the last member is used. Any corruption rejects the entire archive.

    Each archive is streamed twice, to validate and then to extract it, so only one or two
    decompressed blocks are in memory at a time and none are persisted. Python only decompresses;
    all parsing is left to Spark.
    """

    def iter_members(content: bytes, zipped: bool) -> Iterator[tuple[str, BinaryIO]]:
        if zipped:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                entries = (entry for entry in archive.infolist() if not entry.is_dir())
                yield from ((entry.filename, archive.open(entry)) for entry in entries)
            return
        with gzip.open(io.BytesIO(content)) as stream:
            with tarfile.open(fileobj=stream, mode="r:") as archive:
                entries = (entry for entry in archive if entry.isfile())
                yield from (
                    (entry.name, archive.extractfile(entry)) for entry in entries
                )
            # Read to EOF to verify the gzip checksum, which follows the last member.
            while stream.read(block_bytes):
                pass

    def iter_blocks(member: BinaryIO) -> Iterator[bytes]:
        while block := member.read(block_bytes):
            yield block + member.readline()

    def is_valid_utf8(block: bytes) -> bool:
        return len(block.decode(errors="ignore").encode()) == len(block)

    def select_members(content: bytes, zipped: bool) -> list[int] | None:
        index_by_path = {}
        try:
            for index, (path, member) in enumerate(iter_members(content, zipped)):
                invalid_count = sum(
                    not is_valid_utf8(block) for block in iter_blocks(member)
                )
                index_by_path[path] = (
                    index if path.endswith(suffix) and not invalid_count else None
                )
        except _CORRUPT_ARCHIVE_ERRORS:
            return None
        return [index for index in index_by_path.values() if index is not None]

    @arrow_udf("array<int>")
    def select_members_udf(contents: pa.Array, zipped: pa.Array) -> pa.Array:
        indices = map(
            select_members,
            (content.as_py() for content in contents),
            zipped.to_pylist(),
        )
        return pa.array(indices, pa.list_(pa.int32()))

    def iter_rows(
        file_name: str, content: bytes, zipped: bool, wanted: list[int]
    ) -> Iterator[tuple]:
        selected_indices = set(wanted)
        for index, (path, member) in enumerate(iter_members(content, zipped)):
            if index in selected_indices:
                name = path.encode(errors="replace").decode()
                header = member.readline().decode()
                line_no = 2
                for block in iter_blocks(member):
                    yield file_name, name, header, line_no, block.decode()
                    line_no += block.count(b"\n")

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _BLOCK_SCHEMA.split(",")]
        buffer = []
        size = 0
        archives = (archive for batch in batches for archive in batch.to_pylist())
        for row in (row for archive in archives for row in iter_rows(**archive)):
            buffer.append(row)
            if (size := size + len(row[-1])) >= block_bytes:
                yield pa.record_batch(list(zip(*buffer)), names=names)
                buffer, size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), names=names)

    if is_zip is None:
        is_zip = lower("file_name").endswith(".zip")
    archives = files.select("file_name", "content", is_zip.alias("zipped"))
    validated = materialize(
        archives.withColumn("wanted", select_members_udf("content", "zipped"))
    )
    return ValidationResult(
        validated.filter("size(wanted) > 0").mapInArrow(unpack_batches, _BLOCK_SCHEMA),
        validated.filter("wanted IS NULL").select(
            "file_name", lit("damaged").alias("reason")
        ),
    )


def read_archives(
    files: DataFrame, columns: Sequence[str], suffix: str = ".csv", **options: object
) -> ValidationResult:
    """Read the data lines of all UTF-8 CSV members, mapping fields to string columns by position.

    Rows include ``file_name``, ``member`` and ``line_no``. Headers and ragged lines are dropped,
    and empty fields become null. ``options`` are passed to ``unpack_archives``.
    """
    blocks, rejected = unpack_archives(files, suffix, **options)
    header_field_count = array_size(split_raw_fields(get(split_lines("header"), 0)))
    line = posexplode(split_lines("text")).alias("index", "line")
    lines = compute_once(blocks, header_fields=header_field_count).select(
        "file_name", "member", "header_fields", "first_line_no", line
    )
    cells = [
        null_if_empty(field_at(n)).alias(name) for n, name in enumerate(columns, 1)
    ]
    line_no = (col("first_line_no") + col("index")).alias("line_no")
    rows = with_checked_fields(lines).filter("fields IS NOT NULL")
    return ValidationResult(
        rows.select("file_name", "member", line_no, *cells), rejected
    )
