"""Compare each importer with a pure Python reference implementation on the same files."""

import gzip
import io
import json
import re
import tarfile
import zipfile
from contextlib import suppress
from xml.dom import minidom
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyline.plans import imports
from tallyline.plans.exports import export_outline_records
from tallyline.plans.schema import REJECTED_FILES
from tallyline.plans.transform import batch_transform_export
from tallyline.sources.archives import read_archives, unpack_archives
from tests import plain
from tests.support import (
    assert_rows,
    data_folder,
    make_df,
    collect_rows,
    read_table_rows,
)

ARCHIVE_MEMBERS = [
    ("a.csv", b"h\nreplaced by the later member\n"),
    (
        "deep/er/b.csv",
        b'p,c,o,n,d,r\r\n"x, y",Z,d,1, 2 ,many\r\nshort\r\n"a"b,,,,,\r\n,,,,,',
    ),
    ("a.csv", b"p,c\nP,C\n"),
    ("upper.CSV", b"p\nP\n"),
    ("latin.csv", b"p\n\xe9\n"),
    ("empty.csv", b""),
]


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_tar_archive(members):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, data in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            archive.addfile(entry, io.BytesIO(data))
    return buffer.getvalue()


# Synthetic files that deliberately include edge cases and corrupt content.
EDGE_CASE_FILES = {
    "csv": [
        b"note,country,country,confirmed,deaths\r\n"
        b'"two\r\nlines, ""quoted""",A,B,4,1\r\n\r\nx,C,,0,1,more',
        b"province,country\n",
        b'province,country\nfine,row\nstray"quote,row\n',
        b"\n\n",
        b"confirmed,rate\n 12 ,1.5\n1234567890123456789,-2\nlone\rreturn,\r",
    ],
    "outline": [
        b'h\n,early,1\n A ,"p\nq",x\n  ,,2\nA\n\nB,r,2147483647\n,s,2147483647\n',
        f"h\n../A,\x1f\x7f\b\\/𠀋\u2028\nA\nA\n{'é' * 400}\n".encode(),
    ],
    "tsv": [b'\n\nh\nu\n"a\tb"\t\t 7 \t1.5\tmore\r\n\t\t\n\n \n', b"too\nshort\n"],
    "lines": [b"\n\n\na\r\nb\rc\n", b"only"],
    "fixed": [("𠀋" * 33 + "\n\n" + "9" * 90 + "\r\n").encode()],
    "json": [
        b'{"collection":{"record":[1,null,{"province":" ","country":7,"observed":" \\u00e9 ",'
        b'"confirmed":1.0},{"confirmed":1,"confirmed":-2},{"confirmed":2147483648}]}}',
        b'{"collection":{"record":[{"country":"A"}]}} trailing',
        b'{"collection":{"record":{"country":"A"}}}',
        b"[]",
    ],
    "xml": [
        b"<collection><a><record/></a><record><country/><country>B</country>"
        b"<province> &lt;<![CDATA[&]]> </province><confirmed> 3 </confirmed></record><record/>"
        b"</collection>",
        b"<collection><record/><record>",
        b"<other><record/></other>",
    ],
    "zip": [
        zipped(ARCHIVE_MEMBERS[1:]),
        zipped(ARCHIVE_MEMBERS[1:])[:-5],
        zipped(ARCHIVE_MEMBERS[1:]).replace(b"P,C", b"P;C"),
    ],
    "tgz": [make_tar_archive(ARCHIVE_MEMBERS), make_tar_archive(ARCHIVE_MEMBERS)[:-3]],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Extend the sample dataset with empty, undecodable and edge-case files for each format."""
    sample_folder = data_folder("sf0.01")
    folder = tmp_path_factory.mktemp("imports")
    rows = read_table_rows(sample_folder, "import_files")
    for file_format, contents in EDGE_CASE_FILES.items():
        for index, content in enumerate([b"", b"caf\xe9", *contents]):
            name = f"odd {file_format}/+%.{index}"
            rows.append(
                dict(
                    file_name=name,
                    file_format=file_format,
                    charset="UTF-8",
                    content=content,
                )
            )
    pq.write_table(pa.Table.from_pylist(rows), folder / "import_files.parquet")
    pq.write_table(
        pq.read_table(f"{sample_folder}/locations.parquet"),
        folder / "locations.parquet",
    )
    return str(folder)


def iter_file_texts(folder, file_format):
    for row in read_table_rows(folder, "import_files"):
        if row["file_format"] == file_format:
            yield row["file_name"], plain.decode(row["content"], row["charset"]) or ""


def iter_csv_files(folder, file_format="csv"):
    for name, text in iter_file_texts(folder, file_format):
        if records := plain.records(text):
            yield name, records[0], records[1:]


def iter_named_records(folder):
    for name, header, records in iter_csv_files(folder):
        for record_no, record in enumerate(records, 1):
            yield name, record_no, dict(
                reversed([*zip(header, plain.pad_values(record, len(header)))])
            )


def parse_counts(values):
    return (*values[:3], *map(plain.count, values[3:]))


def test_delimited_files(spark, folder):
    expected = [
        (name, line_no, *parse_counts(plain.pad_values(line.split("\t"), 5)))
        for name, text in iter_file_texts(folder, "tsv")
        for line_no, line in enumerate(plain.lines(text), 1)
        if line_no > 4 and line.strip("\t")
    ]
    assert_rows(imports.import_delimited_files(spark, folder), expected)


def test_fixed_width(spark, folder):
    column_spans = [(0, 32), (32, 52), (52, 62), (62, 71), (71, 80)]
    expected = [
        (
            name,
            line_no,
            *parse_counts(
                [line[start:end].strip(" ") or None for start, end in column_spans]
            ),
        )
        for name, text in iter_file_texts(folder, "fixed")
        for line_no, line in enumerate(plain.lines(text), 1)
    ]
    assert_rows(imports.import_fixed_width(spark, folder), expected)


def test_line_groups(spark, folder):
    expected = [
        (name, start // 3 + 1, *plain.pad_values(plain.lines(text)[start:], 3))
        for name, text in iter_file_texts(folder, "lines")
        for start in range(0, len(plain.lines(text)), 3)
    ]
    assert_rows(imports.import_line_groups(spark, folder), expected)


def test_json_records(spark, folder, store):
    def get_field(obj, name, expected_type):
        value = obj.get(name) if isinstance(obj, dict) else None
        return value if type(value) is expected_type else None

    expected = []
    for name, text in iter_file_texts(folder, "json"):
        for document in plain.document(text):
            records = (
                get_field(get_field(document, "collection", dict), "record", list) or []
            )
            for record_no, record in enumerate(records, 1):
                strings = [
                    get_field(record, key, str)
                    for key in ("province", "country", "observed")
                ]
                trimmed = [(string or "").strip(" ") or None for string in strings]
                confirmed = plain.count(str(get_field(record, "confirmed", int)))
                expected.append((name, record_no, *trimmed, confirmed))
    assert_rows(imports.import_json_records(spark, folder, store), expected)
    expected_rejected = [
        (name,)
        for name, text in iter_file_texts(folder, "json")
        if not plain.document(text)
    ]
    assert_rows(
        store.table(REJECTED_FILES).read().select("file_name"), expected_rejected
    )


def test_xml_records(spark, folder, store):
    def find_children(node, name):
        return [child for child in node.childNodes if child.nodeName == name]

    def get_text(element):
        return "".join(child.data for child in element.childNodes)

    expected, expected_rejected = [], []
    for name, text in iter_file_texts(folder, "xml"):
        try:
            roots = find_children(minidom.parseString(text), "collection")
        except ExpatError:
            expected_rejected.append((name,))
            continue
        for record_no, record in enumerate(
            find_children(roots[0], "record") if roots else [], 1
        ):
            field_elements = [
                find_children(record, key) for key in imports.RECORD_MEMBERS
            ]
            values = [
                get_text(elements[0]) if elements else None
                for elements in field_elements
            ]
            expected.append((name, record_no, *parse_counts(values)))
    assert_rows(imports.import_xml_records(spark, folder, store), expected)
    assert_rows(
        store.table(REJECTED_FILES).read().select("file_name"), expected_rejected
    )


def test_archives(spark, folder, store):
    def extract_members(row):
        if row["file_format"] == "zip":
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            return {name: archive.read(name) for name in archive.namelist()}
        archive = tarfile.open(fileobj=io.BytesIO(gzip.decompress(row["content"])))
        entries = filter(tarfile.TarInfo.isfile, archive)
        return {entry.name: archive.extractfile(entry).read() for entry in entries}

    expected, expected_rejected = [], []
    for row in read_table_rows(folder, "import_files"):
        try:
            members = (
                extract_members(row) if row["file_format"] in ("zip", "tgz") else {}
            )
        except (zipfile.BadZipFile, gzip.BadGzipFile, tarfile.TarError, EOFError):
            expected_rejected.append((row["file_name"], "damaged"))
            continue
        for member, content in members.items():
            lines = [plain.fields(line) for line in plain.lines(plain.decode(content))]
            expected += [
                (
                    row["file_name"],
                    member,
                    line_no,
                    *parse_counts(plain.pad_values(fields, 6)),
                )
                for line_no, fields in enumerate(lines[1:], 2)
                if member.endswith(".csv")
                and fields
                and len(fields) == len(lines[0] or [])
            ]
    assert_rows(imports.import_archives(spark, folder, store), expected)
    assert_rows(store.table(REJECTED_FILES).read(), expected_rejected)


def test_union_by_header(spark, folder):
    expected = [
        (name, record_no, *map(record.get, imports.CSV_COLUMNS))
        for name, record_no, record in iter_named_records(folder)
    ]
    assert_rows(imports.union_files_by_header(spark, folder), expected)


def test_type_inference(spark, folder):
    expected = []
    for name, header, records in iter_csv_files(folder):
        for index, column in enumerate(header):
            cells = [
                "".join(record[index : index + 1]).strip(" ") for record in records
            ]
            blank_count, integer_count, decimal_count = (
                sum(bool(re.fullmatch(pattern, cell)) for cell in cells)
                for pattern in ("", r"[+-]?[0-9]{1,18}", r"[+-]?[0-9]+\.[0-9]+")
            )
            text_count = len(cells) - blank_count - integer_count - decimal_count
            dtype = (
                "string"
                if text_count or blank_count == len(cells)
                else "double" if decimal_count else "bigint"
            )
            expected.append(
                (
                    name,
                    index + 1,
                    column,
                    blank_count,
                    integer_count,
                    decimal_count,
                    text_count,
                    dtype,
                )
            )
    assert_rows(imports.guess_value_types(spark, folder), expected)


def test_typed_columns_preserve_all_values(spark):
    folder = data_folder("sf0.01")
    typed_df = imports.import_typed_columns(spark, folder)
    parsers = {"bigint": int, "double": float, "string": str}
    assert dict(typed_df.dtypes)["rate"] == "double"

    def parse_cell(cell, dtype):
        return (
            parsers[dtype](cell)
            if cell and (dtype == "string" or cell.strip(" "))
            else None
        )

    expected = [
        (
            name,
            record_no,
            *[
                parse_cell(record.get(column), dtype)
                for column, dtype in typed_df.dtypes[2:]
            ],
        )
        for name, record_no, record in iter_named_records(folder)
    ]
    assert_rows(typed_df, expected)


def test_outline_records(spark, folder):
    expected = []
    for name, _, rows in iter_csv_files(folder, "outline"):
        records = [(None, [])]
        for country, province, confirmed in (plain.pad_values(row, 3) for row in rows):
            if (country or "").strip(" "):
                records.append((country, []))
            records[-1][1].append((province or "", plain.count(confirmed)))
        for record_no, (country, members) in enumerate(records):
            counts = [count for _, count in members if count is not None]
            total = sum(counts) if counts else None
            if provinces := [province for province, _ in members]:
                expected.append(
                    (name, record_no, country, len(members), provinces, total)
                )
    assert_rows(imports.group_outline_records(spark, folder), expected)


def test_transformed_exports(spark, folder, tmp_path):
    locations = sorted(
        read_table_rows(folder, "locations"), key=lambda row: -row["loc_id"]
    )
    location_ids = {
        (r["province_state"] or None, r["country_region"]): r["loc_id"]
        for r in locations
    }
    expected = []
    for name, record_no, record in iter_named_records(folder):
        location_key = (record.get("province"), record.get("country"))
        deaths = plain.count(record.get("deaths"))
        confirmed = plain.count(record.get("confirmed"))
        fatality_rate = deaths / confirmed if confirmed and deaths is not None else None
        expected.append(
            (
                name,
                name.rpartition(".")[0],
                record_no,
                location_ids.get(location_key),
                *location_key,
                fatality_rate,
            )
        )
    assert_rows(
        collect_rows(batch_transform_export(spark, folder, str(tmp_path))), expected
    )
    files = [
        row
        for row in read_table_rows(folder, "import_files")
        if row["file_format"] == "csv"
    ]
    decoded = {
        row["file_name"]: plain.decode(row["content"], row["charset"]) for row in files
    }
    expected_rejected = {
        name
        for name, text in decoded.items()
        if text is None or plain.records(text) is None
    }
    rejected_df = spark.read.json(
        [str(path) for path in tmp_path.glob("_rejected/*.json")]
    )
    assert {row.file_name for row in rejected_df.collect()} == expected_rejected
    assert len(list(tmp_path.glob("*.csv"))) == len(files) - len(expected_rejected)


def test_large_archive_member_is_unpacked_in_blocks(spark):
    content = make_tar_archive(
        [("a.csv", "".join(f"{n},é\r\n" for n in range(1, 5001)).encode())]
    )
    files_df = make_df(spark, "file_name string, content binary", [("a.tgz", content)])
    block_sizes = collect_rows(
        unpack_archives(files_df, block_bytes=999).rows.selectExpr("octet_length(text)")
    )
    assert max(block_sizes) < (1020,)
    records_df = read_archives(files_df, ["n", "text"], block_bytes=999).rows.drop(
        "file_name", "member"
    )
    assert_rows(records_df, [(n, str(n), "é") for n in range(2, 5001)])


@pytest.mark.parametrize("mode", ["record", "row"])
def test_exported_outline_records(spark, folder, tmp_path, mode):
    expected = {}
    for name, _, rows in iter_csv_files(folder, "outline"):
        record_no, key = 0, None
        for cells in (plain.pad_values(row, 3) for row in rows):
            if (starts_record := (cells[0] or "").strip(" ")) or mode == "row":
                record_no = record_no + 1
                key = cells[0] if starts_record else None
            entry = dict(zip(imports.OUTLINE_COLUMNS, cells))
            text = json.dumps(entry, ensure_ascii=False, separators=",:").replace(
                "u001f", "u001F"
            )
            expected.setdefault((name, record_no, key), []).append(text)
    exports = collect_rows(export_outline_records(spark, folder, str(tmp_path), mode))
    assert_rows(
        [(*record, text) for *record, _, text in exports],
        [
            (*record, '{ "rows" : [ ' + ",".join(rows) + "] }")
            for record, rows in expected.items()
        ],
    )
    written_files = {
        path.name: path.read_bytes().decode() for path in tmp_path.glob("*.json")
    }
    assert sorted(written_files.items()) == sorted(row[3:] for row in exports)
    for *_, key, name, _ in exports:
        assert not re.fullmatch("[A-Za-z]{1,50}", key or "") or key in name


def iter_discovered_records(folder):
    """Yield each readable file's name and its records as dicts of column name to raw text."""
    for name, text in iter_file_texts(folder, "tsv"):
        lines = [line.split("\t") for line in plain.lines(text)]
        yield name, [dict(reversed([*zip(lines[2], cells)])) for cells in lines[4:]]
    column_spans = [(0, 32), (32, 52), (52, 62), (62, 71), (71, 80)]
    for name, text in iter_file_texts(folder, "fixed"):
        yield name, [
            {
                f"Column {n}": line[start:end].strip(" ")
                for n, (start, end) in enumerate(column_spans, 1)
            }
            for line in plain.lines(text)
        ]
    for name, text in iter_file_texts(folder, "json"):
        match plain.document(text) and json.loads(text, parse_int=str, parse_float=str):
            case {"collection": {"record": list(items)}}:
                objects = [
                    item.items() if isinstance(item, dict) else [] for item in items
                ]
                serializers = {str: str, bool: json.dumps}
                yield name, [
                    {
                        k: serializers[type(v)](v)
                        for k, v in fields
                        if type(v) in serializers
                    }
                    for fields in objects
                ]
    for name, text in iter_file_texts(folder, "xml"):
        with suppress(ElementTree.ParseError):
            root = ElementTree.fromstring(text)
            records = [
                node
                for node in root
                if (root.tag, node.tag) == ("collection", "record")
            ]
            record_fields = map(reversed, records)
            yield name, [
                {c.tag: "" if len(c) else c.text for c in fields}
                for fields in record_fields
            ]


def test_discovered_columns(spark, folder, store):
    type_patterns = {
        "bigint": "[+-]?[0-9]{1,18}",
        "double": r"[+-]?([0-9]{1,18}|[0-9]+\.[0-9]+)",
    }
    parsers = {"bigint": int, "double": float, "string": str}
    expected = []
    for name, records in iter_discovered_records(folder):
        for column in set().union(*records):
            cells = {n: record.get(column) or "" for n, record in enumerate(records, 1)}
            non_blank = [cell.strip(" ") for cell in cells.values() if cell.strip(" ")]
            matching_types = (
                t
                for t in type_patterns
                if all(re.fullmatch(type_patterns[t], cell) for cell in non_blank)
            )
            dtype = next(matching_types, "string")
            expected += [
                (
                    name,
                    n,
                    column,
                    dtype,
                    *[parsers[t](cell) if t == dtype else None for t in parsers],
                )
                for n, cell in cells.items()
                if cell.strip(" ")
            ]
    assert_rows(imports.import_discovered_columns(spark, folder, store), expected)
    reasons = dict(collect_rows(store.table(REJECTED_FILES).read()))
    assert (
        reasons["odd fixed/+%.1"] == "undecodable"
        and reasons["odd xml/+%.3"] == "malformed"
    )
    assert not set(reasons) & {row[0] for row in expected}
