"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that using it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving row order, with timestamps in UTC."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting row evaluations across jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, [tuple(map(_as_utc, row)) for row in result.fetchall()])


def _as_utc(value: object) -> object:
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    values = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(0,) if value is None else (1, value) for value in values]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
