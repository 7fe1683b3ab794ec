"""External Parquet tables in the Spark catalog, partitioned into weekly chunks.

Files are never overwritten. New data is staged in a new *load* folder, and ``ALTER TABLE`` points
the table or its chunks at it only after the write succeeds. Each chunk is therefore replaced
atomically even if a job is interrupted, and a query can read from the table it replaces.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyline.folders import get_folder_size, list_names, make_folder, qualify_path
from tallyline.functions.times import bucket_start, day_bucket, utc_midnight
from tallyline.operators.columns import with_defaults
from tallyline.operators.constraints import ConstraintError
from tallyline.operators.series import to_utc_date
from tallyline.session import configure, new_scratch_folder, unique_name

CHUNK = "chunk"
CHUNK_DAYS = 7

_LOAD = "load"
_NULL_CHUNK = f"{CHUNK}=__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and storage layout of a table.

    ``columns`` maps names to SQL types. ``chunk_by`` is the date or timestamp column used for
    weekly partitioning. ``defaults`` supplies values for columns missing from the input. Files are
    sorted by ``sort_by``, falling back to ``keys``.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    chunk_by: str | None = None
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def key_types(self) -> dict[str, str]:
        """The SQL type of each key column."""
        return {key: self.columns[key] for key in self.keys}

    def like(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


def chunk_start_date(day: date) -> date:
    """Return the start date (Monday) of the chunk containing ``day``."""
    return bucket_start(CHUNK_DAYS, day)


class Store:
    """A catalog database whose tables are stored under one shared folder."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = configure(spark)
        self.name = _validate_identifier(name)
        uri = qualify_path(spark, folder)
        self.folder = unquote(uri)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_sql_string_literal(self.folder)}"
        )
        registered_uri = spark.catalog.getDatabase(self.name).locationUri
        if unquote(urlsplit(registered_uri).path) != unquote(urlsplit(uri).path):
            raise ValueError(
                f"database {self.name} belongs to {registered_uri}, not to {folder}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared folder."""
        return cls(spark, unique_name("tallyline"), new_scratch_folder(spark, "store"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating an empty one if it does not exist."""
        table = Table(self, spec)
        if not self.spark.catalog.tableExists(table.name):
            table.create()
        return table

    def existing(self, specs: Iterable[TableSpec]) -> list[Table]:
        """Return the tables in ``specs`` that exist in this store."""
        tables = [Table(self, spec) for spec in specs]
        return [table for table in tables if self.spark.catalog.tableExists(table.name)]

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a SQL view in this store."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}.{_validate_identifier(name)} AS {query}"
        )


class Table:
    """A handle to a table in a ``Store``. All table state is held in the catalog."""

    def __init__(self, store: Store, spec: TableSpec):
        self.store = store
        self.spec = spec
        self.spark = store.spark
        self.name = f"{store.name}.{_validate_identifier(spec.name)}"
        self.folder = f"{store.folder}/{spec.name}"

    def create(self) -> None:
        """Register an empty table in the catalog."""
        if get_folder_size(self.spark, self.folder).files:
            raise FileExistsError(
                f"{self.folder} holds files, but the catalog does not know {self.name}; "
                "a store that outlives its session needs a persistent catalog"
            )
        schema_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.spec.columns.items()
        )
        partitioning = f"PARTITIONED BY ({CHUNK} DATE)" if self.spec.chunk_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet {partitioning} "
            f"LOCATION {_sql_string_literal(self._empty_load())}"
        )

    def read(self, chunks: Iterable[date] | None = None) -> DataFrame:
        """Read the declared columns, optionally restricted to the given chunks."""
        df = self.scan()
        return (df if chunks is None else df.filter(col(CHUNK).isin(*chunks))).drop(
            CHUNK
        )

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read rows in the date range ``[start, end)``, using partition pruning."""
        df = self.scan().filter(
            (col(CHUNK) >= chunk_start_date(start)) & (col(CHUNK) < end)
        )
        if self.spec.columns[self.spec.chunk_by] != "date":
            start = utc_midnight(start)
            end = utc_midnight(end)
        time_col = col(self.spec.chunk_by)
        return df.filter((time_col >= start) & (time_col < end)).drop(CHUNK)

    def scan(self) -> DataFrame:
        """Read the full table, including its ``chunk`` partition column."""
        return self.spark.table(self.name)

    def chunks(self) -> set[date]:
        """Return the start dates of the table's chunks."""
        if not self.spec.chunk_by:
            return set()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return _parse_chunk_dates(row[0] for row in partitions)

    def chunk_column(self, df: DataFrame) -> Column:
        """Return the partition expression for ``df``, or null if the table is unpartitioned."""
        if not self.spec.chunk_by:
            return lit(None).cast("date")
        return day_bucket(CHUNK_DAYS, to_utc_date(df, self.spec.chunk_by))

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema: apply defaults, cast types and drop extra columns."""
        columns = self.spec.columns.items()
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns
        ]
        return with_defaults(df, self.spec.defaults).selectExpr(*cast_exprs)

    def replace(self, df: DataFrame) -> Table:
        """Replace all rows with ``df`` and return the table."""
        self.publish(self.write_load(df), instead_of=self.chunks())
        return self

    def replace_chunks(
        self, df: DataFrame, chunks: Iterable[date], kept: DataFrame | None = None
    ) -> None:
        """Replace the given chunks with ``df`` and ``kept``, leaving other chunks unchanged."""
        self.publish(self.write_load(df, kept), instead_of=chunks)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df`` as new files without reading or rewriting existing ones.

        Without ``rebalance`` there is no shuffle, and each task writes one file per chunk.
        """
        if self.spec.chunk_by:
            # New chunks are created under the table location, so it must not contain dropped ones.
            self._alter(f"SET LOCATION {_sql_string_literal(self._empty_load())}")
        # A micro-batch runs in its own session, and each session caches table metadata.
        df.sparkSession.catalog.refreshTable(self.name)
        self._sorted(self._chunked(df, rebalance)).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def write_load(self, df: DataFrame, kept: DataFrame | None = None) -> str:
        """Stage ``df`` in a new load folder, not visible until published, and return its path.

        ``kept`` holds rows scanned directly from this table. They are already well partitioned,
        so they are copied without a shuffle.
        """
        output_df = self._chunked(df, rebalance=True)
        if kept is not None:
            output_df = output_df.unionByName(self._chunked(kept, rebalance=False))
        return self.write_as_partitioned(output_df)

    def write_as_partitioned(self, df: DataFrame) -> str:
        """Stage ``df`` without repartitioning and return the load path.

        ``df`` must have the schema returned by ``scan``. Each task writes a sorted file per chunk.
        """
        load_path = self._new_load()
        writer = self._sorted(df).write.option("maxRecordsPerFile", 0)
        (writer.partitionBy(CHUNK) if self.spec.chunk_by else writer).parquet(load_path)
        return load_path

    def read_load(self, load_path: str) -> DataFrame:
        """Read a load folder, whether or not it has been published."""
        return self.spark.read.schema(self.scan().schema).parquet(load_path).drop(CHUNK)

    def publish(self, load_path: str, instead_of: Iterable[date] = ()) -> None:
        """Point the table at a staged load and drop any ``instead_of`` chunks not in that load."""
        if not self.spec.chunk_by:
            self._alter(f"SET LOCATION {_sql_string_literal(load_path)}")
            return
        names = list_names(self.spark, load_path)
        if _NULL_CHUNK in names:
            raise ConstraintError(
                f"{self.name} cannot store rows without {self.spec.chunk_by}"
            )
        staged = _parse_chunk_dates(names)
        existing = self.chunks()
        locations = {
            chunk: f"LOCATION {_sql_string_literal(f'{load_path}/{CHUNK}={chunk}')}"
            for chunk in staged
        }
        if new_chunks := sorted(staged - existing):
            self._alter(
                "ADD " + " ".join(f"{_partition(c)} {locations[c]}" for c in new_chunks)
            )
        for chunk in sorted(staged & existing):
            self._alter(f"{_partition(chunk)} SET {locations[chunk]}")
        self.drop_chunks(set(instead_of) - staged)

    def drop_chunks(self, chunks: Iterable[date]) -> None:
        """Drop chunks from the catalog without deleting their files; see ``retired_folders``."""
        if chunks := sorted(chunks):
            self._alter("DROP IF EXISTS " + ", ".join(map(_partition, chunks)))

    def location(self, chunk: date | None = None) -> str:
        """Return the storage location of ``chunk``, or of the table if no chunk is given."""
        partition = _partition(chunk) if chunk else ""
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition} AS JSON"
        ).collect()
        return json.loads(metadata[0][0])["location"].rstrip("/")

    def retired_folders(self) -> list[str]:
        """List the folders that the table no longer references.

        The library does not delete them. They can be removed once no job is running.
        """
        locations = [self.location(chunk) for chunk in self.chunks()] + [
            self.location()
        ]
        folders = [
            name
            for name in list_names(self.spark, self.folder)
            if name.startswith(_LOAD)
        ]
        if self.spec.chunk_by:
            folders = [
                f"{load_name}/{name}"
                for load_name in folders
                for name in list_names(self.spark, f"{self.folder}/{load_name}")
                if name.startswith(CHUNK)
            ]
        referenced = {
            location[location.rindex(f"/{_LOAD}_") + 1 :] for location in locations
        }
        return [
            f"{self.folder}/{folder}" for folder in folders if folder not in referenced
        ]

    def analyze(self, include_columns: bool = True) -> None:
        """Compute table statistics for the optimizer and store them in the catalog.

        Size and row count come from file metadata. ``include_columns`` requires a full scan.
        """
        names = [
            f"`{name}`"
            for name, dtype in self.spec.columns.items()
            if dtype != "variant"
        ]
        columns_clause = f"FOR COLUMNS {', '.join(names)}" if include_columns else ""
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS {columns_clause}")

    def properties(self) -> dict[str, str]:
        """Return all table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def get_property(self, key: str) -> str | None:
        """Return a table property, or ``None`` if it is not set."""
        return self.properties().get(key)

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Set one or more table properties."""
        pairs = ", ".join(
            f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
            for key, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({pairs})")

    def set_property(self, key: str, value: str | None) -> None:
        """Set a table property, or unset it if ``value`` is ``None``."""
        if value is None:
            self._alter(f"UNSET TBLPROPERTIES IF EXISTS ({_sql_string_literal(key)})")
        else:
            self.set_properties({key: value})

    def _chunked(self, df: DataFrame, rebalance: bool) -> DataFrame:
        """Conform ``df`` to the table schema and add the partition column, if any.

        Rebalancing consolidates each chunk into a few tasks while still splitting large chunks.
        """
        output_df, partition_cols = self.conform(df), []
        if self.spec.chunk_by:
            output_df = output_df.withColumn(CHUNK, self.chunk_column(output_df))
            partition_cols = [CHUNK]
        return output_df.hint("rebalance", *partition_cols) if rebalance else output_df

    def _sorted(self, df: DataFrame) -> DataFrame:
        partition_cols = [CHUNK] if self.spec.chunk_by else []
        sort_cols = [*partition_cols, *(self.spec.sort_by or self.spec.keys)]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def _new_load(self) -> str:
        return f"{self.folder}/{unique_name(_LOAD)}"

    def _empty_load(self) -> str:
        load_path = self._new_load()
        make_folder(self.spark, load_path)
        return load_path

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _parse_chunk_dates(names: Iterable[str]) -> set[date]:
    prefix = f"{CHUNK}="
    return {
        date.fromisoformat(n.removeprefix(prefix))
        for n in names
        if n.startswith(prefix)
    }


def _partition(chunk: date) -> str:
    return f"PARTITION ({CHUNK} = '{chunk}')"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(
            f"a catalog name has only letters, digits and underscores: {name!r}"
        )
    return name
