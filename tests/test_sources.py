"""Tests for source readers using files on disk. Malformed inputs are synthetic."""

import os
from datetime import date

import pytest

from tallyline.sources.csv_files import read_file_records, load_csv, read_csv_dir
from tallyline.sources.csv_parts import read_csv_parts
from tallyline.sources.documents import read_json_records, read_xml_records
from tallyline.sources.files import read_file_lines, read_files, read_text_lines
from tallyline.sources.lines import LineOptions, clean_csv, read_delimited, read_lines
from tallyline.sources.reports import read_if_modified, read_new_files
from tallyline.sources.sheets import read_wide, parse_day_columns
from tests.support import assert_rows, collect_rows, utc, write_files


@pytest.fixture
def tiny_blocks(setting):
    setting("spark.sql.files.maxPartitionBytes", "300")


def test_lines_are_numbered_across_splits_and_part_files(
    spark, tmp_path, tiny_blocks, at_any_scale
):
    lines = [f"é {n}\r." * (n % 4) for n in range(200)]
    folder = write_files(
        tmp_path / "a b", {"1+1 %.txt": "\r\n".join(lines), "empty.txt": ""}
    )
    write_files(tmp_path / "a b" / "parts.txt", {"part-0": "x\ny\n", "part-1": "z"})
    assert_rows(
        read_text_lines(spark, folder).select("file_name", "line_no", "line"),
        [("1+1 %.txt", line_no, line) for line_no, line in enumerate(lines, 1)]
        + [("parts.txt", line_no, line) for line_no, line in enumerate("xyz", 1)],
    )


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1", "utf-16"])
def test_encodings(spark, tmp_path, encoding):
    (tmp_path / "a.txt").write_bytes("Côte\nÅ".encode(encoding))
    lines = read_file_lines(read_files(spark, str(tmp_path), encoding))
    assert_rows(lines, [("a.txt", 1, "Côte"), ("a.txt", 2, "Å")])


def test_reports_are_filtered_by_date_or_modification_time(spark, tmp_path):
    names = [
        "12-30-2020.csv",
        "12-31-2020.csv",
        "01-01-2021.csv",
        "02-30-2021.csv",
        "notes.txt",
    ]
    folder = write_files(tmp_path, dict.fromkeys(names, "header\n"))
    for name in names[1:]:
        os.utime(tmp_path / name, (0, 0))
    new_files = read_new_files(spark, folder, after=date(2020, 12, 30))
    assert_rows(
        new_files.select("file_name"), [("12-31-2020.csv",), ("01-01-2021.csv",)]
    )
    modified_files = read_if_modified(spark, folder, since=utc("2021-01-02"))
    assert_rows(modified_files.select("file_name"), [("12-30-2020.csv",)])


def test_each_file_is_validated_against_its_own_header(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a": 'x,y\n"1,1",2\n3\n4,5,6\n7,"8\n', "b": "x,y,z\n4,5,6\n"}
    )
    valid_df, rejected_df = clean_csv(read_text_lines(spark, folder), ["x", "y"])
    assert_rows(valid_df, [("a", 2, "1,1", "2"), ("b", 2, "4", "5")])
    assert_rows(
        rejected_df.select("file_name", "line_no"), [("a", 3), ("a", 4), ("a", 5)]
    )


def test_load_csv_maps_columns_by_position(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": 'any,old,names\n"A ""B""",1/22/20, 3\n,,\n'}
    )
    loaded = load_csv(
        spark, folder, {"place": "string", "time": "timestamp", "count": "int"}
    )
    assert_rows(loaded, [('A "B"', utc("2020-01-22"), 3), (None, None, None)])


@pytest.mark.parametrize(
    "line, error", [("a,many", "holds no int"), ("a,1,2", "FAILED_READ_FILE")]
)
def test_load_csv_fails_on_malformed_line(spark, tmp_path, line, error):
    folder = write_files(tmp_path, {"a.csv": f"place,count\n{line}\n"})
    with pytest.raises(Exception, match=error):
        load_csv(spark, folder, {"place": "string", "count": "int"}).select(
            "count"
        ).collect()


def test_read_csv_dir_merges_schemas(spark, tmp_path):
    folder = write_files(
        tmp_path, {"1.csv": "\ufeffa,b.c\n1,2\n", "2.csv": "a,d,b.c\n3,4,5\n"}
    )
    df = read_csv_dir(spark, f"{folder}/*.csv")
    assert df.columns == ["file_name", "record_no", "a", "b.c", "d"]
    assert_rows(df, [("1.csv", 1, "1", "2", None), ("2.csv", 1, "3", "5", "4")])


def test_line_options(spark, tmp_path):
    text = 'odd " title\nh;h\nunits\n"a\n;b";\n;\n'
    files = read_files(spark, write_files(tmp_path, {"f": text}))
    records = read_file_records(files, ";", ignore_lines=1)
    options = LineOptions(1, 1, 1, keep_empty_rows=False, empty_as_null=False)
    assert_rows(
        read_delimited(records, ["x", "y"], ";", options=options),
        [("f", 4, "a\n;b", "")],
    )
    pairs = read_lines(read_file_lines(files), 2, LineOptions(ignore_lines=3))
    assert_rows(pairs, [("f", 1, '"a', ';b";'), ("f", 2, ";", None)])


def test_document_options(spark, tmp_path):
    file_contents = {
        "j": '[{"v":" a "},{"v":" "}]',
        "x": "<r><i><v> a </v></i><i><v> </v></i></r>",
    }
    files = read_files(spark, write_files(tmp_path, file_contents))
    untrimmed = read_json_records(files, [], {"v": "string"})
    assert_rows(untrimmed.rows, [("j", 1, " a "), ("j", 2, " ")])
    assert_rows(untrimmed.rejected, [("x", "malformed")])
    trimmed = read_xml_records(
        files, ["r", "i"], {"v": "string"}, trim=True, keep_empty=False
    )
    assert_rows(trimmed.rows, [("x", 1, "a"), ("x", 2, None)])


def test_read_wide_preserves_row_order_and_parses_header_dates(
    spark, tmp_path, tiny_blocks
):
    body = "".join(f'"P, {n}",C,1,2,{n},\n' for n in range(60))
    folder = write_files(
        tmp_path, {"s.csv": "P/S,C/R,Lat,Long,12/31/20,1/1/21\n" + body}
    )
    sheet = read_wide(spark, f"{folder}/s.csv")
    assert list(parse_day_columns(sheet).values()) == [
        date(2020, 12, 31),
        date(2021, 1, 1),
    ]
    assert collect_rows(sheet.orderBy("row_pos").select("province_state")) == [
        (f"P, {n}",) for n in range(60)
    ]


@pytest.mark.parametrize("days", ["1/1/21,Total", "1/1/21,1/1/21"])
def test_read_wide_rejects_invalid_or_duplicate_date_headers(spark, tmp_path, days):
    with pytest.raises(ValueError, match="headings"):
        read_wide(spark, write_files(tmp_path, {"s.csv": f"p,c,lat,lon,{days}\n"}))


def test_multiline_records_span_splits_and_unbalanced_quote_corrupts_only_its_line(
    spark, tmp_path, tiny_blocks, at_any_scale
):
    texts = ["a\nb", '"\r\n\n"', "\n", "\n", ",\n,", "long\n" * 100, 'x""\n""y']
    records = [
        '"{}",{}'.format(text.replace('"', '""'), n) for n, text in enumerate(texts)
    ]
    malformed_lines = ['"never closed,1', "one", "1,2,3", '5" pipe,1']
    write_files(
        tmp_path, {"part-0": "\r\n".join(["\ufeffk,v", *malformed_lines, "", *records])}
    )
    (tmp_path / "part-1").write_bytes(b'v,w\n\xff,1\n"two\nlines","and\nmore"\n')
    assert collect_rows(
        read_csv_parts(spark, str(tmp_path)).orderBy("row_pos").drop("row_pos")
    ) == [
        *[(None, None, None, line) for line in malformed_lines],
        *[(text, str(n), None, None) for n, text in enumerate(texts)],
        (None, None, None, ""),
        (None, "two\nlines", "and\nmore", None),
    ]


def test_valid_json_with_large_values_is_not_rejected(spark, tmp_path):
    template = '{"s": "%s", "i": 7, "d": 1e2, "b": true, "other": %s}'
    file_contents = {
        "long string": f"[{template % ('x' * 21_000_000, 0)}]",
        "long number": f'[{template % ("x", "9" * 5000)}, {{"s": 1, "i": 1.0, "d": "1", "b": 0}}]',
        "cut": f"[{template % ('x' * 21_000_000, 0)}",
    }
    field_types = {"s": "string", "i": "int", "d": "double", "b": "boolean"}
    valid_df, rejected_df = read_json_records(
        read_files(spark, write_files(tmp_path, file_contents)), [], field_types
    )
    assert_rows(rejected_df, [("cut", "malformed")])
    assert_rows(
        valid_df.selectExpr("file_name", "record_no", "length(s)", "i", "d", "b"),
        [
            ("long string", 1, 21_000_000, 7, 100.0, True),
            ("long number", 1, 1, 7, 100.0, True),
            ("long number", 2, None, None, None, None),
        ],
    )
