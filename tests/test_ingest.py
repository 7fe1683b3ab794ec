"""Tests for daily ingestion from files on disk. The reports and their errors are synthetic."""

from datetime import date

import pytest

from tallyline.operators.constraints import ConstraintError
from tallyline.plans import ingest, schema
from tallyline.plans.audit import audit_files, load_modified_lines, find_invalid_lines
from tallyline.plans.ingest import IngestSummary, ingest_reports, refresh_snapshot
from tallyline.plans.progress import read_marker, save_marker
from tallyline.plans.staging import merge_reports
from tallyline.sources.tables import load_table
from tests.support import (
    assert_rows,
    with_read_counter,
    data_folder,
    make_df,
    utc,
    write_files,
    write_tables,
)

SIX_COLUMN_HEADER = "province,country,updated,confirmed,deaths,recovered\n"
EIGHT_COLUMN_HEADER = SIX_COLUMN_HEADER.replace("\n", ",lat,lon\n")
REPORTS = {
    "12-30-2020.csv": SIX_COLUMN_HEADER
    + "North,Aland,2020-12-29T10:00:00,10,1,0\n,Borland,12/29/20 09:00,4,7,1\nbroken,row\n,,,,,\n",
    "12-31-2020.csv": SIX_COLUMN_HEADER
    + "North,Aland,2020-12-29T10:00:00,99,9,9\nSouth,Aland,12/29/20,many,,\n",
    "01-01-2021.csv": "\ufeff"
    + EIGHT_COLUMN_HEADER
    + "North,Aland,2020-12-30T10:00:00,15,2,3,45,-100\r\n,Borland,12/29/2020 9:00,5,,1,,\r\n",
    "notes.txt": "not a report\n",
}
EXPECTED_SERIES = [
    ("North", "Aland", utc("2020-12-29 10:00"), 10, 1, 0),
    ("North", "Aland", utc("2020-12-30 10:00"), 15, 2, 3),
    ("", "Borland", utc("2020-12-29 09:00"), 5, None, 1),
]


def make_lines_df(spark, files):
    rows = [
        (name, 7 * index, line)
        for name, text in files.items()
        for index, line in enumerate(text.splitlines())
    ]
    return make_df(spark, "file_name string, line_pos bigint, line string", rows)


def read_stored_series(store):
    return store.table(schema.SERIES).read().drop("file_date", "report_id")


def test_ingest_recovers_from_interruption_and_is_idempotent(store, tmp_path, stop_at):
    folder = write_files(tmp_path, REPORTS)
    series = store.table(schema.SERIES)
    with stop_at(ingest, "refresh_rollup"):
        ingest_reports(folder, store)
    assert read_marker(series) is None

    summary = ingest_reports(folder, store)
    assert summary == IngestSummary(
        ["12-30-2020.csv", "01-01-2021.csv"], ["12-31-2020.csv"], 3
    )
    assert read_marker(series) == date(2021, 1, 1)
    assert_rows(read_stored_series(store), EXPECTED_SERIES)
    assert_rows(
        store.table(schema.UNLOADED_LINES)
        .read()
        .select("file_name", "line_pos", "reason"),
        [
            ("12-30-2020.csv", 4, "ragged"),
            ("12-31-2020.csv", 2, "refused_file"),
            ("12-31-2020.csv", 3, "bad_count"),
        ],
    )
    snapshot_df = store.table(schema.LOCATION_SNAPSHOT).read()
    assert_rows(snapshot_df, [("North", "Aland", 45.0, -100.0, 0.0, 0.0)])
    changes_df = store.table(schema.DAILY_CHANGE.spec).read()
    assert_rows(
        changes_df.select("country_region", "confirmed_change", "deaths_change"),
        [("Aland", 5, 1), ("Borland", 0, None)],
    )

    def list_table_files():
        return [
            sorted(table.scan().inputFiles()) for table in store.existing(schema.TABLES)
        ]

    files_before = list_table_files()
    assert ingest_reports(folder, store) == IngestSummary([], [], 3)
    assert list_table_files() == files_before

    write_files(
        tmp_path, {"12-31-2020.csv": REPORTS["12-31-2020.csv"].replace("many", "2")}
    )
    save_marker(series, date(2020, 12, 30))
    assert ingest_reports(folder, store).refused_files == []
    corrected_rows = [
        (*EXPECTED_SERIES[0][:3], 99, 9, 9),
        ("South", "Aland", utc("2020-12-29"), 2, None, None),
    ]
    assert_rows(read_stored_series(store), EXPECTED_SERIES[1:] + corrected_rows)
    assert store.table(schema.UNLOADED_LINES).read().count() == 1


def test_summary_flags_snapshot_from_rejected_report(store, tmp_path):
    folder = write_files(tmp_path, {"12-31-2020.csv": REPORTS["12-31-2020.csv"]})
    assert ingest_reports(folder, store).snapshot_from_refused_file


def test_snapshot_refresh_does_not_read_older_report_contents(spark, store, tmp_path):
    reports = {
        "01-01-2021.csv": EIGHT_COLUMN_HEADER,
        "01-02-2021.csv": EIGHT_COLUMN_HEADER + ",A,,,,,45,-100",
    }
    lines_df = load_table(
        spark, write_tables(tmp_path, lines=make_lines_df(spark, reports)), "lines"
    )
    guard_expr = (
        "if(file_name = '01-01-2021.csv', raise_error('read in vain'), line) AS line"
    )
    snapshot = refresh_snapshot(
        lines_df.selectExpr("file_name", "line_pos", guard_expr), store
    )
    assert snapshot.read().count() == 1


def test_merge_with_rollup_refresh_scans_batch_only_twice(spark, store):
    reports_df = load_table(spark, data_folder("sf0.001"), "daily_reports")
    merge_reports(reports_df, store, rollups=[schema.DAILY_CHANGE])
    batch_df, read_counter = with_read_counter(reports_df)
    merge_reports(batch_df, store, rollups=[schema.DAILY_CHANGE])
    assert read_counter.value == 2 * reports_df.count()


def test_ingest_handles_empty_folder(store, tmp_path):
    assert ingest_reports(str(tmp_path), store) == IngestSummary([], [], 0)


def test_snapshot_keeps_last_valid_line_per_location_and_ignores_older_files(
    spark, store
):
    latest_report = (
        EIGHT_COLUMN_HEADER
        + ",A,,,,,1,1\n,A,,,,,-45,80\n,A,,,,,91,0\n, ,,,,,1,1\ncut\n"
    )
    snapshot = refresh_snapshot(
        make_lines_df(spark, {"01-02-2021.csv": latest_report}), store
    )
    refresh_snapshot(make_lines_df(spark, REPORTS), store)
    assert_rows(snapshot.read(), [("", "A", -45.0, 80.0, None, None)])
    assert_rows(
        store.table(schema.REJECTED_SNAPSHOT_LINES).read().select("reason"),
        [("repeated_place",), ("missing_point",), ("missing_country",), ("ragged",)],
    )


def test_audit_detects_and_counts_each_validation_error(spark, at_scale):
    lines = [
        '"cut,A',
        " , ,,,,",
        "P, ,1/1/21,,,",
        ",A, ,x,,",
        ",A,2/30/21,x,,",
        ",A,1/1/21,,,1.5",
    ]
    lines += [",A,1/1/21,1,,", *[",A,2021-01-01T00:00:00,2,,"] * 20]
    files = {
        "01-01-2021.csv": SIX_COLUMN_HEADER + "\n".join(lines),
        "12-31-2020.csv": "\ufeff" + SIX_COLUMN_HEADER,
        "01-03-2021.csv": 'bad"header\nline',
    }
    reasons = ["missing_country", "missing_time", "bad_time", "bad_count"]
    assert_rows(
        find_invalid_lines(make_lines_df(spark, files)).select("line_no", "reason"),
        [(2, "ragged")] * 2
        + [*enumerate(reasons, 4), *enumerate(["repeated_key"] * 20, 9)],
    )
    listing_df = make_df(
        spark, "file_name string", zip([*files, "01-02-2021.csv", "x"])
    )
    assert_rows(
        audit_files(listing_df, make_lines_df(spark, files)),
        [
            ("12-31-2020.csv", 6, 0, 0, 0, 0, 0, 0, True, False),
            ("01-01-2021.csv", 6, 27, 1, 1, 4, 21, 1, False, False),
            ("01-02-2021.csv", None, 0, 0, 0, 0, 0, 0, True, False),
            ("01-03-2021.csv", None, 1, 1, 0, 0, 0, 0, True, True),
        ],
    )


def test_modified_files_are_loaded_once(spark, store):
    modification_times = [
        ("12-31-2020.csv", utc("2021-01-05")),
        ("01-01-2021.csv", utc("2021-01-02")),
    ]
    listing_df = make_df(
        spark, "file_name string, modified_at timestamp", modification_times
    )
    args = (
        listing_df,
        make_lines_df(spark, REPORTS),
        store,
        date(2021, 1, 1),
        utc("2021-01-05"),
    )
    first_load_df = load_modified_lines(*args).select(
        "file_name", "line_no", "behind_marker"
    )
    assert_rows(
        first_load_df, [("12-31-2020.csv", 2, True), ("12-31-2020.csv", 3, True)]
    )
    assert load_modified_lines(*args).isEmpty()


def test_strict_merge_raises_and_lenient_merge_quarantines_invalid_rows(spark, store):
    reports_df = load_table(spark, data_folder("sf0.001"), "daily_reports")
    with pytest.raises(ConstraintError):
        merge_reports(reports_df, store, strict=True)
    assert not store.existing(schema.TABLES)
    for _ in range(2):
        merge_reports(reports_df, store)
    assert_rows(
        store.table(schema.REJECTED_REPORTS).read().drop("reason"),
        reports_df.filter(
            "country_region IS NULL OR observation_date IS NULL"
        ).distinct(),
    )
