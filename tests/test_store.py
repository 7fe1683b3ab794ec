"""Tests for table loads, upserts, expiry, compaction and recovery from interrupted writes."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tallyline.operators.constraints import ConstraintError, check_constraints
from tallyline.plans import schema
from tallyline.sinks.catalog import Store, Table, TableSpec
from tallyline.sinks.loading import append_new, compact_table, replace_table, upsert
from tallyline.sinks.rollups import drop_chunks_before
from tests.support import assert_rows, with_read_counter, make_df

SCHEMA = "id int, day date, value int, version int"
SPEC = TableSpec(
    "counts",
    dict(column.split() for column in SCHEMA.split(", ")),
    keys=("id", "day"),
    required=("version",),
    chunk_by="day",
    defaults={"value": 0},
)
WEEKS = [date(2020, 3, 2) + timedelta(weeks=n) for n in range(3)]
ROWS = [(1, week_start, 10, 2) for week_start in WEEKS]


@pytest.fixture
def table(spark, store):
    return store.table(SPEC).replace(make_df(spark, SCHEMA, ROWS))


def files(table, week):
    return {path for path in table.scan().inputFiles() if f"chunk={week}" in path}


def test_replace_table_retires_all_previous_partitions(spark, table):
    replace_table(make_df(spark, SCHEMA, [(2, WEEKS[1], None, 1)]), table)
    assert_rows(table.read(), [(2, WEEKS[1], None, 1)])
    assert table.chunks() == {WEEKS[1]}
    retired = table.retired_folders()
    assert len(retired) == 3 and table.location(WEEKS[1]) not in retired


@pytest.mark.parametrize("row", [ROWS[0], (2, WEEKS[0], 1, None), (2, None, 1, 1)])
def test_constraint_violation_leaves_table_unchanged(spark, table, row):
    with pytest.raises(ConstraintError):
        replace_table(make_df(spark, SCHEMA, [ROWS[0], row]), table)
    assert_rows(table.read(), ROWS)


def test_violations_are_listed_per_key_and_rule(spark):
    df = make_df(spark, "id int, value int", [(1, 1), (1, None), (2, 2), (None, 3)])
    assert_rows(
        check_constraints(df, ["id"], ["value"]),
        [(1, "repeated_key", 2), (1, "value_null", 1), (None, "id_null", 1)],
    )


def test_upsert_keeps_latest_version_and_skips_unaffected_partitions(
    spark, table, at_any_scale
):
    unaffected_files = files(table, WEEKS[2])
    batch = [
        (1, WEEKS[0], None, 2),
        (1, WEEKS[1], 99, 1),
        (2, WEEKS[1], 5, 1),
        (2, WEEKS[1], 4, 3),
    ]
    upsert(make_df(spark, SCHEMA, batch), table, ["version"])
    assert_rows(table.read(), [batch[0], *ROWS[1:], batch[3]])
    assert files(table, WEEKS[2]) == unaffected_files


def test_repeated_upserts_do_not_accumulate_small_files(spark, table):
    for row_id in range(2, 14):
        upsert(make_df(spark, SCHEMA, [(row_id, WEEKS[0], 0, 1)]), table)
    assert table.read().count() == 15
    assert len(files(table, WEEKS[0])) <= spark.sparkContext.defaultParallelism + 1


def test_upsert_interrupted_between_partitions_loses_no_data(spark, table, monkeypatch):
    revised = [(1, week_start, 11, 3) for week_start in WEEKS]
    original_alter = Table._alter

    def alter_first_week_only(self, change):
        if str(WEEKS[0]) not in change:
            raise InterruptedError
        original_alter(self, change)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_alter", alter_first_week_only)
        upsert(make_df(spark, SCHEMA, revised), table, ["version"])
    assert_rows(table.read(), [revised[0], *ROWS[1:]])
    upsert(make_df(spark, SCHEMA, revised), table, ["version"])
    assert_rows(table.read(), revised)


def test_append_new_inserts_new_keys_once_with_defaults(spark, table):
    files_before = files(table, WEEKS[0])
    batch = make_df(
        spark, "id int, day date, version int", [(1, WEEKS[0], 9), (2, WEEKS[0], 1)] * 2
    )
    for _ in range(2):
        append_new(batch, table)
    assert_rows(table.read(), [*ROWS, (2, WEEKS[0], 0, 1)])
    assert files_before < files(table, WEEKS[0])


def test_append_new_writes_no_files_for_empty_batch(spark, store):
    table = store.table(replace(SPEC, chunk_by=None))
    append_new(make_df(spark, SCHEMA, []), table)
    assert not table.scan().inputFiles()


def test_append_does_not_restore_rows_from_dropped_partition(spark, store):
    table = store.table(SPEC)
    table.append(make_df(spark, SCHEMA, ROWS))
    drop_chunks_before(table, WEEKS[1] + timedelta(days=3))
    table.append(make_df(spark, SCHEMA, [(7, WEEKS[0], 1, 1)]))
    assert_rows(table.read(), [(7, WEEKS[0], 1, 1), *ROWS[1:]])


@pytest.mark.parametrize(
    "spec", [SPEC, replace(SPEC, chunk_by=None)], ids=["chunked", "plain"]
)
def test_retired_folders_contain_exactly_the_unreferenced_files(spark, store, spec):
    table = store.table(spec)
    df = make_df(spark, SCHEMA, ROWS)
    table.append(df)
    table.replace(df.limit(2))
    upsert(df.limit(1), table)
    table.append(df)

    def to_paths(uris):
        return {Path(urlsplit(uri).path) for uri in uris}

    def list_parquet_files(folders):
        return {
            file for folder in to_paths(folders) for file in folder.rglob("*.parquet")
        }

    live_files = to_paths(table.scan().inputFiles())
    assert (
        live_files
        and list_parquet_files(table.retired_folders())
        == list_parquet_files([table.folder]) - live_files
    )


def test_read_between_prunes_partitions(table):
    df = table.read_between(WEEKS[1], WEEKS[2])
    assert [tuple(row) for row in df.collect()] == [ROWS[1]]
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_compaction_recovers_from_interruption_and_skips_single_sorted_file(
    spark, table, stop_at
):
    table.append(make_df(spark, SCHEMA, [(0, WEEKS[0], 1, 1)]))
    expected = [(0, WEEKS[0], 1, 1), *ROWS]
    unaffected_files = files(table, WEEKS[1])
    with stop_at(Table, "publish"):
        compact_table(table)
    assert_rows(table.read(), expected)
    compact_table(table)
    assert_rows(table.read(), expected)
    assert (
        len(files(table, WEEKS[0])) == 1 and files(table, WEEKS[1]) == unaffected_files
    )
    column_stats = dict(spark.sql(f"DESCRIBE EXTENDED {table.name} value").collect())
    assert (column_stats["min"], column_stats["max"]) == ("1", "10")


@pytest.mark.parametrize("file_size, expected_files", [("128m", 1), ("1m", 3)])
def test_compaction_sorts_large_files_into_disjoint_ranges_and_is_idempotent(
    spark, store, setting, file_size, expected_files
):
    table = store.table(replace(SPEC, columns={**SPEC.columns, "filler": "binary"}))
    filler = "unhex(sha2(string(id), 512)) AS filler"
    columns = [f"DATE '{WEEKS[0]}' AS day", "1 AS version", filler]
    for start_id in range(3):
        table.append(
            spark.range(start_id, 420_000, 3, 1).selectExpr("id", *columns),
            rebalance=False,
        )

    def get_file_paths():
        return [Path(urlsplit(uri).path) for uri in files(table, WEEKS[0])]

    assert [path.stat().st_size > 8 * 2**20 for path in get_file_paths()] == [True] * 3
    setting("spark.sql.files.maxPartitionBytes", file_size)
    compact_table(table)
    ids_per_file = sorted(
        pq.ParquetFile(path).read(["id"])["id"].to_pylist() for path in get_file_paths()
    )
    assert len(ids_per_file) == expected_files and sum(ids_per_file, []) == list(
        range(420_000)
    )
    compacted_files = files(table, WEEKS[0])
    compact_table(table)
    assert files(table, WEEKS[0]) == compacted_files


@pytest.mark.parametrize("load, scans", [(upsert, 2), (append_new, 1)])
def test_batch_is_scanned_at_most_twice(spark, table, load, scans, at_any_scale):
    batch, read_counter = with_read_counter(
        make_df(spark, SCHEMA, [ROWS[0], (2, WEEKS[1], 5, 1)])
    )
    load(batch, table, ["version"])
    assert read_counter.value == 2 * scans and table.read().count() == 4


def test_table_properties_are_persisted(store, table):
    table.set_property("note", "it's a \\ note")
    assert store.table(SPEC).get_property("note") == "it's a \\ note"
    table.set_property("note", None)
    assert table.get_property("note") is None


def test_store_can_only_be_reopened_at_original_location(spark, store, tmp_path):
    name = f"{store.name}_odd"
    folder = f"{tmp_path}/it's 100% é"
    Store(spark, name, folder).table(SPEC).replace(make_df(spark, SCHEMA, ROWS))
    table = Store(spark, name, f"{folder}/").table(SPEC)
    table.append(make_df(spark, SCHEMA, ROWS[:1]))
    compact_table(table)
    assert_rows(table.read(), ROWS + ROWS[:1])
    assert len(files(table, WEEKS[0])) == 1
    with pytest.raises(ValueError, match="belongs to"):
        Store(spark, name, str(tmp_path))


def test_every_declared_table_can_be_created_and_compacted(store):
    for spec in schema.TABLES:
        compact_table(store.table(spec))


def test_table_creation_fails_when_files_exist_without_catalog_entry(
    spark, store, table
):
    with pytest.raises(FileExistsError, match="persistent catalog"):
        Store(spark, f"{store.name}_again", store.folder).table(SPEC)
