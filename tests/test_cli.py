"""End-to-end tests of the CLI jobs. All input files are synthetic."""

import json
import zipfile
from datetime import date

import pytest

from tallyline.cli import main, discover_queries
from tallyline.plans import rebuild, schema
from tests.support import assert_rows, data_folder, make_df, write_files, write_tables

HEADER = "Province/State,Country/Region,Lat,Long,1/22/20,1/23/20,1/24/20,1/25/20,1/26/20,1/27/20\n"
SHEETS = {
    "confirmed.csv": HEADER
    + "North,US,45,-100,1,3,6,10,9,12\n,Borland,30,120,2,4,n/a,7,8,8\n",
    "deaths.csv": HEADER
    + ",Borland,30,120,0,0,0,0,1,1\nNorth,US,45,-100,0,0,1,1,1,2\nNorth,US,,,9,,,,,\n",
    "recovered.csv": HEADER
    + "North,US,,,0,0,0,1,2,2\n,Borland,,,0,1,1,1,1,3\n,borland,,,1,,,,,\n",
}
AREA_SCHEMA = "area_id bigint, parent_id bigint, layer string, area_name string"
BOX_SCHEMA = "west double, south double, east double, north double"


@pytest.fixture
def run(store, capsys):
    def run_command(command, *args):
        main(
            [
                command,
                "--store",
                store.folder,
                "--database",
                store.name,
                *map(str, args),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(spark, store, run, tmp_path):
    write_files(tmp_path, SHEETS)
    sheets = [tmp_path / name for name in SHEETS]
    areas = [
        (1, None, "continent", "West", None, None, None, None),
        (2, 1, "region", "Plains", -101.0, 44.0, -99.0, 46.0),
    ]
    write_tables(tmp_path, areas=make_df(spark, f"{AREA_SCHEMA}, {BOX_SCHEMA}", areas))

    assert (
        run("geocode", sheets[0], tmp_path / "areas.parquet")
        == "2 points asked about\n"
    )
    assert run("rebuild", *sheets) == "RebuildSummary(facts=11, locations=2)\n"
    assert run("rebuild", *sheets) == "nothing has changed\n"
    query = """
        SELECT w.*, us_state, continent FROM confirmed_weekly w JOIN locations USING (loc_id)
    """
    try:
        spark.catalog.dropTempView("locations")
        spark.catalog.dropTempView("confirmed_weekly")
        run("sql", query, "--output", tmp_path / "answer")
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert_rows(
        spark.read.parquet(str(tmp_path / "answer")),
        [
            (1, date(2020, 1, 20), 10, 9, 1.8, 4, -1, "Plains", "West"),
            (1, date(2020, 1, 27), 12, 3, 3.0, 3, 3, "Plains", "West"),
            (2, date(2020, 1, 20), 8, 12, 3.0, 7, 1, None, None),
            (2, date(2020, 1, 27), 8, 0, 0.0, 0, 0, None, None),
        ],
    )
    assert_rows(
        store.table(schema.REJECTED_CELLS).read().select("metric", "reason", "cell"),
        [
            ("confirmed", "bad_count", "n/a"),
            ("deaths", "repeated_place", None),
            ("recovered", "unknown_place", None),
        ],
    )
    run("expire", "2020-01-27")
    assert store.table(schema.FACTS).read().count() == 2
    assert "chunk=2020-01-20" in run("retired")


def test_rebuild_keeps_ids_with_multiline_fields_ragged_rows_and_schema_drift(
    store, run, tmp_path
):
    parts = {
        "part-0": 'p,c,y,x,1/22/20,1/23/20\n"Two\nlines",A,1,2,3,4\nKorvath, South,C,1,2,9,10\n',
        "part-1": "p,c,lat,lon,1/23/20,1/24/20\n,Short,1,2,5\n,B,1,2,7,8\n",
    }
    run("rebuild", *[write_files(tmp_path, parts)] * 3)
    locations_df = store.table(schema.LOCATIONS).read()
    assert_rows(
        locations_df.select("loc_id", "province_state"), [(1, "Two\nlines"), (4, None)]
    )
    facts_df = store.table(schema.FACTS).read()
    totals_df = facts_df.selectExpr("loc_id", "day(observation_date)", "deaths_total")
    assert_rows(totals_df, [(1, 22, 3), (1, 23, 4), (4, 23, 7), (4, 24, 8)])
    ragged_rows = [
        ("ragged_row", "Korvath, South,C,1,2,9,10"),
        ("ragged_row", ",Short,1,2,5"),
    ]
    assert_rows(
        store.table(schema.REJECTED_CELLS).read().select("reason", "cell"),
        ragged_rows * 3,
    )
    reasons_df = store.table(schema.REJECTED_LOCATIONS).read().select("reason")
    assert_rows(reasons_df, [("ragged_row",)] * 2)


def test_interrupted_rebuild_is_not_skipped_on_retry(run, tmp_path, stop_at):
    write_files(tmp_path, SHEETS)
    sheets = [tmp_path / name for name in SHEETS]
    with stop_at(rebuild, "rebuild_metric_rollups"):
        run("rebuild", *sheets)
    assert run("rebuild", *sheets) == "RebuildSummary(facts=11, locations=2)\n"


def test_staging_load_is_atomic(store, run, tmp_path):
    valid_csv = "any,old,names\n1,2020-01-22,5\n"
    assert (
        run("stage", "deaths", write_files(tmp_path, {"a.csv": valid_csv}))
        == "1 rows staged\n"
    )
    invalid_lines = [f"2,2020-01-22{suffix}" for suffix in ("", ",1,1", ",x", ",")]
    for line in (*invalid_lines, "1,2020-01-22,6"):
        with pytest.raises(Exception, match="FAILED_READ_FILE|holds no int|violations"):
            run("stage", "deaths", write_files(tmp_path, {"a.csv": valid_csv + line}))
    assert_rows(
        store.table(schema.STAGED_COUNTS["deaths"]).read(), [(1, date(2020, 1, 22), 5)]
    )


def test_marker_can_be_set_and_cleared(run):
    assert run("marker", "--set", "2020-12-27") == run("marker") == "2020-12-27\n"
    assert run("marker", "--clear") == "None\n"


def test_audit_includes_empty_files(spark, tmp_path):
    reports = {"01-01-2021.csv": "", "01-02-2021.csv": "p,c,t\n,A,never\n"}
    main(
        ["audit", write_files(tmp_path / "in", reports), "--output", f"{tmp_path}/out"]
    )
    audit_df = spark.read.parquet(f"{tmp_path}/out").select("file_name", "accepted")
    assert_rows(audit_df, [("01-01-2021.csv", True), ("01-02-2021.csv", False)])


@pytest.fixture
def transform(spark, tmp_path):
    def run_recipe(files, **recipe):
        write_files(tmp_path, {"recipe.json": json.dumps(recipe)})
        write_tables(
            tmp_path, ids=make_df(spark, "place string, id int", [("North, East", 7)])
        )
        paths = [
            write_files(tmp_path / "in", files),
            f"{tmp_path}/recipe.json",
            f"{tmp_path}/out",
        ]
        main(["transform", *paths, "--lookup", f"ids={tmp_path}/ids.parquet"])
        return {
            path.name: path.read_text() for path in (tmp_path / "out").glob("[!._]*")
        }

    return run_recipe


def rejected(output_dir):
    lines = (
        line for path in output_dir.glob("_rejected/*.json") for line in path.open()
    )
    entries = map(json.loads, lines)
    return {entry["file_name"]: entry["reason"].partition(":")[0] for entry in entries}


def test_transform_exports_each_dataset_with_its_own_schema(
    transform, capsys, tmp_path
):
    files = {
        "a.tsv": "place\tn\nNorth, East\t2\n",
        "none.tsv": "x\tplace",
        "unfit.tsv": "n\n1",
    }
    files |= {"b.1": "n\tplace\n3", "b.2": "n\tplace\n4", "cut.tsv": 'place\n"No'}
    step = {
        "op": "lookup",
        "dimension": "ids",
        "on": ["place"],
        "values": ["id"],
        "order": ["id"],
    }
    exports = transform(files, read={"separator": "\t"}, steps=[step])
    assert exports.pop("a.csv") == 'place,n,id\n"North, East",2,7\n'
    assert exports.pop("none.csv") == "x,place,id\n"
    assert sorted(exports.values()) == ["n,place,id\n3,,\n", "n,place,id\n4,,\n"]
    assert rejected(tmp_path / "out") == {"unfit.tsv": "unfit", "cut.tsv": "malformed"}
    assert capsys.readouterr().out == "4 datasets exported, 2 listed in _rejected\n"


def test_transform_resolves_column_positions_per_file(transform):
    files = {
        "a": "Country,n,x\nA,1,",
        "b": "id,country,x\n2,B,",
        "c": "k,K,,k\n1,2,3,4",
    }
    exports = transform(
        files, steps=[{"op": "select_positions", "positions": [2, 1, 3]}]
    )
    assert exports == {
        "a.csv": "n,Country,x\n1,A,\n",
        "b.csv": "country,id,x\nB,2,\n",
        "c.csv": "K 2,k,Column 3\n2,1,3\n",
    }


def test_transform_infers_json_fields_and_records_rejections(transform, tmp_path):
    files = {
        "a": '[{"n": 1}, {"k": "x", "n": 2.50}, {"n": -1}]',
        "cut": '[{"n": 1',
        "bare": "[]",
    }
    step = {"op": "reject", "where": "n < 0", "reason": "negative"}
    read_options = {"format": "json", "record_path": [], "guess_types": True}
    assert transform(files, read=read_options, steps=[step]) == {
        "a.csv": "n,k\n1.0,\n2.5,x\n"
    }
    assert rejected(tmp_path / "out") == {
        "a": "negative",
        "cut": "malformed",
        "bare": "no_columns",
    }


def test_transform_output_can_be_used_as_lookup_table(transform, tmp_path):
    transform(
        {"a.csv": "place\nSouth\nNorth\nSouth"},
        steps=[{"op": "number_rows", "name": "id"}],
    )
    step = {"op": "lookup", "dimension": "d", "on": ["place"], "values": ["id"]}
    step["order"] = ["record_no"]
    write_files(tmp_path, {"next.json": json.dumps({"steps": [step]})})
    paths = [str(tmp_path / name) for name in ("in", "next.json", "next")]
    main(["transform", *paths, "--csv-lookup", f"d={tmp_path}/out"])
    assert (
        tmp_path / "next" / "a.csv"
    ).read_text() == "place,id\nSouth,1\nNorth,2\nSouth,1\n"


@pytest.mark.parametrize(
    "text, read, write, expected",
    [
        (
            "ab 1\ncd 2",
            {"format": "fixed", "widths": {"k": 3}},
            {"format": "tsv"},
            "k\nab\ncd\n",
        ),
        (
            "k  n\nab 1",
            {"format": "fixed", "widths": [3, 1], "header_lines": 1},
            {},
            "k,n\nab,1\n",
        ),
        ('odd "\nk\nunit\n1', {"ignore_lines": 1, "skip_lines": 1}, {}, "k\n1\n"),
        ("1\n2,3", {"header_lines": 0}, {}, "Column 1,Column 2\n1,\n2,3\n"),
        ("h\na,b", {"format": "delimited", "columns": ["k"]}, {}, "k\na\n"),
        (
            "a\nb",
            {"format": "lines"},
            {"format": "txt", "row": "<${line_1}>"},
            "<a><b>",
        ),
        (
            "n,k\n1,a",
            {"format": "typed_csv"},
            {"format": "json", "row": "[${n},${k}]"},
            '[1,"a"]',
        ),
        (
            '[{"n":1}]',
            {"format": "json", "record_path": [], "members": {"n": "int"}},
            {},
            "n\n1\n",
        ),
    ],
)
def test_transform_converts_between_formats(transform, text, read, write, expected):
    assert list(transform({"a": text}, read=read, write=write).values()) == [expected]


def test_transform_splits_archive_into_one_file_per_record(transform, tmp_path):
    (tmp_path / "in").mkdir()
    with zipfile.ZipFile(tmp_path / "in" / "all.zip", "w") as archive:
        archive.writestr("2.csv", "k,v\nB,3\n")
        archive.writestr("1.csv", "k,v\nA,1\n,2\n")
    assert transform(
        {},
        read={"format": "archive", "columns": ["k", "v"]},
        steps=[{"op": "number_records", "name": "record", "key": "k"}],
        write={"format": "txt", "row": "${v}", "separator": "+"},
        split_by="record",
    ) == {"all_1.txt": "1+2", "all_2.txt": "3"}


def test_builtin_queries_run_by_name(spark, capsys):
    assert {"stream_change_view", "rank_locations"} <= set(discover_queries())
    main(["query", "find_series_gaps", data_folder("sf0.001")])
    assert "missing_days" in capsys.readouterr().out
