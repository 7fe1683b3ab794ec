"""Write files with explicit names and exact contents from Spark tasks.

Spark's built-in writers generate file names and append the same terminator to every row, so this
module uses Arrow file systems instead. Each file is written to a hidden temporary path and renamed
when complete, so a retried task simply rewrites its files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_replace,
    right,
    when,
)

from tallyline.folders import make_folder, qualify_path
from tallyline.functions.text import empty_if_null
from tallyline.session import materialize
from tallyline.sinks.templates import Template

# Matches path separators, control characters, hidden-file prefixes and empty names.
_UNSAFE_NAME_PATTERN = r"[/\\:\x00-\x1f]|^[._]|^$"
# The name length limit on common file systems, and how many characters always fit after a hash.
_MAX_NAME_BYTES = 255
_TAIL_LENGTH = 55
_COPY_BUFFER_BYTES = 8 * 2**20


def safe_file_name(name: Column) -> Column:
    """Sanitize a string column into a valid, non-hidden file name.

    Names that are unsafe or too long for the file system are cleaned or truncated, then prefixed
    with a hash of the original to avoid collisions.
    """
    name = empty_if_null(name)
    cleaned = regexp_replace(name, _UNSAFE_NAME_PATTERN, "-")
    full_name = when(cleaned == name, name).otherwise(
        concat_ws("-", md5(name), cleaned)
    )
    truncated = concat_ws("-", md5(name), right(cleaned, lit(_TAIL_LENGTH)))
    return when(octet_length(full_name) <= _MAX_NAME_BYTES, full_name).otherwise(
        truncated
    )


def write_files(
    df: DataFrame, folder: str, template: Template, copy_from: str | None = None
) -> DataFrame:
    """Write each row's ``text`` to its ``file``, using the template's prefix, separator and suffix.

    A file's rows must be contiguous within one partition. If ``copy_from`` is set, ``text`` names
    a file in that folder whose bytes are copied instead. Returns one row per ``file``, with a
    ``has_rows`` flag and any additional input columns, which must be constant within a file.
    """
    spark = df.sparkSession
    make_folder(spark, folder)
    target_uri = _arrow_uri(spark, folder)
    source_uri = _arrow_uri(spark, copy_from or folder)
    key_cols = df.drop("text").columns
    prefix = template.prefix
    separator = template.separator
    suffix = template.suffix

    def encode_text(text_batches: Iterator[pd.Series]) -> Iterator[Iterable[bytes]]:
        return (
            [separator.join(texts).encode()] for texts in text_batches if len(texts)
        )

    def read_source_files(
        name_batches: Iterator[pd.Series],
    ) -> Iterator[Iterable[bytes]]:
        fs, root = FileSystem.from_uri(source_uri)
        for name in chain.from_iterable(name_batches):
            with fs.open_input_stream(f"{root}/{name}", compression=None) as source:
                yield iter(partial(source.read, _COPY_BUFFER_BYTES), b"")

    def write_contents(file: NativeFile, text_batches: Iterator[pd.Series]) -> bool:
        has_rows = False
        file.write(prefix.encode())
        for blocks in (
            read_source_files(text_batches) if copy_from else encode_text(text_batches)
        ):
            file.write(separator.encode() if has_rows else b"")
            file.writelines(blocks)
            has_rows = True
        file.write(suffix.encode())
        return has_rows

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = FileSystem.from_uri(target_uri)
        groups = (
            group
            for pdf in batches
            for group in pdf.groupby(key_cols, sort=False)["text"]
        )
        written_files = []
        for key, file_groups in groupby(groups, key=itemgetter(0)):
            name = key[key_cols.index("file")]
            if re.search(_UNSAFE_NAME_PATTERN, name):
                raise ValueError(f"not a safe file name: {name!r}")
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                has_rows = write_contents(
                    file, (texts.dropna() for _, texts in file_groups)
                )
            fs.move(temp_path, f"{root}/{name}")
            written_files.append((*key, has_rows))
        yield pd.DataFrame(written_files, columns=[*key_cols, "has_rows"])

    output_schema = f"{df.select(key_cols).schema.toDDL()}, has_rows boolean"
    return materialize(df.mapInPandas(write_partition, output_schema))


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", qualify_path(spark, folder))
