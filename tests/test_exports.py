"""Tests for exporter output on disk and in a database. Edge-case strings are synthetic."""

import csv
import json
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when

from tallyline.functions.delimited import join_fields
from tallyline.model import TOTALS
from tallyline.operators.reshape import pivot_long
from tallyline.plans.exports import (
    export_delimited_reports,
    export_json_template,
    export_wide_sheet,
)
from tallyline.plans.schema import REPORT_FEED_SCHEMA
from tallyline.sinks.files import safe_file_name
from tallyline.sinks.templates import Template, html_table
from tallyline.sinks.text import (
    write_batches,
    write_delimited,
    write_split,
    write_templated,
)
from tallyline.sources.csv_files import read_file_records
from tallyline.sources.csv_parts import scan_records
from tallyline.sources.files import read_files
from tallyline.sources.sheets import format_day_header
from tests.support import (
    assert_rows,
    data_folder,
    to_ddl,
    make_df,
    read_table_rows,
    write_files,
    write_tables,
)


def read_output_files(output_dir):
    return {path.name: path.read_bytes().decode() for path in output_dir.glob("[!._]*")}


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_export_quotes_fields_only_when_required(spark, tmp_path, separator):
    texts = [
        None,
        *["".join(c) for n in range(4) for c in product('é ,\t"\\\r\n#', repeat=n)],
    ]
    df = make_df(
        spark,
        "id int, text string, other string",
        [(n, t, t) for n, t in enumerate(texts)],
    )
    write_delimited(df, str(tmp_path), separator)
    written_df = read_file_records(read_files(spark, str(tmp_path)), separator).filter(
        "line_no > 1"
    )
    assert_rows(
        written_df.select("line"), df.select(join_fields(df.columns, separator))
    )
    scanned_df = scan_records(spark, str(tmp_path), separator).filter(
        "line NOT LIKE 'id%'"
    )
    assert_rows(scanned_df, written_df.select("line"))
    assert all(
        text.startswith(separator.join(df.columns))
        for text in read_output_files(tmp_path).values()
    )


def test_report_export_round_trips_multiline_fields(spark, tmp_path):
    rows = [
        (1, None, None, "A\r\nB", "C\n", *[None] * 6),
        (2, None, None, "", "D", *[None] * 6),
    ]
    data_dir = write_tables(
        tmp_path, daily_reports=make_df(spark, to_ddl(REPORT_FEED_SCHEMA), rows)
    )
    records_df = export_delimited_reports(spark, data_dir, rows_per_file=1).filter(
        "file_format = 'csv'"
    )
    assert_rows(
        records_df, [("csv", 1, '1,"A\r\nB","C\n",,,,'), ("csv", 2, '2,"",D,,,,')]
    )


def test_exports_reject_non_empty_output_directory(spark, tmp_path):
    output_dir = write_files(tmp_path, {"keep.txt": "mine"})
    df = spark.range(1)
    template = Template(lit("row"))
    for export in (
        lambda: write_delimited(df, output_dir),
        lambda: write_templated(df, output_dir, template),
        lambda: write_split(df, output_dir, template, lit("keep.txt"), ["id"]),
    ):
        with pytest.raises(FileExistsError):
            export()
    assert read_output_files(tmp_path) == {"keep.txt": "mine"}


def test_each_templated_file_is_a_complete_document(spark, tmp_path):
    df = spark.range(0, 45_000, numPartitions=3).filter("id <= 15000")
    write_templated(
        df, str(tmp_path), Template(col("id").cast("string"), "[", ",", "]")
    )
    arrays = sorted(json.loads(text) for text in read_output_files(tmp_path).values())
    assert [number for numbers in arrays for number in numbers] == list(range(15_001))


def test_json_export_contains_each_location_once(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    export_json_template(spark, data_dir, str(tmp_path))
    exported = [
        row
        for text in read_output_files(tmp_path).values()
        for row in json.loads(text)["rows"]
    ]
    assert_rows(
        [(row["id"], row["province"]) for row in exported],
        [
            (row["loc_id"], row["province_state"])
            for row in read_table_rows(data_dir, "locations")
        ],
    )


def test_html_export_writes_complete_table(spark, tmp_path):
    df = make_df(spark, "`a<b` string, n int", [("x & y", None)])
    write_templated(df, str(tmp_path), html_table(df.columns))
    (page,) = read_output_files(tmp_path).values()
    table = "<tr><th>a&lt;b</th><th>n</th></tr>\n<tr><td>x &amp; y</td><td></td></tr>"
    assert page.endswith(f"<table>\n{table}\n</table>\n</body></html>\n")


def test_split_export_uses_safe_file_names_and_sorts_rows(spark, tmp_path):
    rows = [("a b%.txt", 10, "late"), ("a b%.txt", 9, "early"), ("none", 1, None)]
    rows += [(name, 1, "x") for name in ("../up", "..", "_hidden", "", "n" * 300)]
    df = make_df(spark, "name string, place int, text string", rows)
    template = Template(col("text"), "<", ";", ">")
    write_split(
        df, str(tmp_path / "o u%t"), template, safe_file_name(col("name")), ["place"]
    )
    files = read_output_files(tmp_path / "o u%t")
    assert files.pop("a b%.txt") == "<early;late>" and files.pop("none") == "<>"
    assert list(files.values()) == ["<x>"] * 5
    with pytest.raises(Exception, match="not a safe file name"):
        write_split(df, str(tmp_path / "unsafe"), template, col("name"), ["place"])
    assert (
        not (tmp_path / "up").exists()
        and not (tmp_path / "unsafe" / "_SUCCESS").exists()
    )


def test_file_names_are_preserved_up_to_filesystem_length_limit(
    spark, tmp_path, at_any_scale
):
    name = "é" * 127 + "x"
    file_name = safe_file_name(lit(name))
    write_split(spark.range(20), str(tmp_path), Template(lit("x")), file_name, ["id"])
    assert read_output_files(tmp_path) == {name: "x" * 20}


def test_split_export_merges_parts_of_skewed_file(spark, tmp_path):
    df = spark.range(600_000).selectExpr("id * 7919 % 600000 AS id")
    text = when(~col("id").between(100_000, 399_999), col("id").cast("string"))
    name = when(col("id") < 3, "few.gz").otherwise("many")
    write_split(df, str(tmp_path), Template(text, "[", ",", "]"), name, ["id"])
    assert {
        name: json.loads(text) for name, text in read_output_files(tmp_path).items()
    } == {
        "few.gz": [0, 1, 2],
        "many": [*range(3, 100_000), *range(400_000, 600_000)],
    }


def test_batches_split_by_row_number(spark, tmp_path):
    write_batches(
        spark.range(5), str(tmp_path), Template.of_lines(col("id")), ["id"], 2, "%d"
    )
    assert read_output_files(tmp_path) == {"1": "0\n1\n", "2": "2\n3\n", "3": "4\n"}


def test_wide_export_unpivots_to_original_input(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    export_wide_sheet(spark, data_dir, str(tmp_path))
    sheets = read_output_files(tmp_path / "deaths").values()
    rows = [row for text in sheets for row in csv.DictReader(text.splitlines())]
    assert_rows(
        [
            (r["loc_id"], day, cell)
            for r in rows
            for day, cell in r.items()
            if cell and "/" in day
        ],
        [
            (
                str(r["loc_id"]),
                format_day_header(r["observation_date"]),
                str(r["deaths_total"]),
            )
            for r in read_table_rows(data_dir, "location_totals")
        ],
    )


def test_wide_export_peak_task_memory_does_not_grow_with_density(
    spark, tmp_path_factory, setting, task_metrics
):
    setting("spark.sql.shuffle.partitions", "1")

    def measure_peak_memory(step):
        totals_df = spark.range(0, 40 * 5000, step).selectExpr(
            "id DIV 40 AS loc_id",
            "DATE '2020-03-01' + int(id % 40) AS observation_date",
            *[f"int(id) AS {total}" for total in TOTALS],
        )
        data_dir = write_tables(
            tmp_path_factory.mktemp("totals"), location_totals=totals_df
        )
        tasks = task_metrics(lambda: export_wide_sheet(spark, data_dir))
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(step=1) < 1.1 * measure_peak_memory(step=39)


def test_pivot_keeps_all_ids_and_takes_max_of_duplicate_cells(spark):
    cells = [
        (1, "a", 3),
        (1, "a", 5),
        (1, "a", None),
        (1, None, 0),
        (2, "b", -1),
        (None, "c", 9),
    ]
    long_df = make_df(spark, "id int, key string, value int", cells)
    wide_df = pivot_long(
        long_df, ["id"], "key", "value", {"b": "B", "a": "A", None: "none"}
    )
    assert wide_df.columns == ["id", "B", "A", "none"]
    assert_rows(
        wide_df, [(1, None, 5, 0), (2, -1, None, None), (None, None, None, None)]
    )
    assert_rows(pivot_long(long_df, ["id"], "key", "value", {}), [(1,), (2,), (None,)])


@pytest.mark.parametrize("width", [1, 32, 33, 130])
def test_pivot_maps_values_to_correct_columns_at_any_width(spark, width):
    long_df = make_df(
        spark,
        "id int, key int, value string",
        [(1, n, f"v{n}") for n in range(-1, 140)],
    )
    wide_df = pivot_long(
        long_df, ["id"], "key", "value", {n: f"v{n}" for n in reversed(range(width))}
    )
    assert_rows(wide_df, [(1, *wide_df.columns[1:])])
    assert len(wide_df.columns) == width + 1
