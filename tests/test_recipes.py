"""Tests for column operations and filters, used directly and in recipes."""

from datetime import date

import pytest

from tallyline.operators.columns import drop_columns, rename_columns, select_positions
from tallyline.operators.filters import filter_equal, filter_facets, filter_regex
from tallyline.operators.recipes import (
    DATASET_COLUMN,
    POSITION_COLUMN,
    apply_recipe,
    apply_recipe_with_rejects,
    get_data_columns,
)
from tallyline.sinks.templates import json_cells
from tests.support import assert_rows, make_df, collect_rows


@pytest.fixture
def sheets(spark):
    ddl = f"{DATASET_COLUMN} string, `Place/Name` string, `1.22` string, `1.23` string, {POSITION_COLUMN} int"
    rows = [
        ("a", "North", "1", "3", 5),
        ("a", " ", None, "", 6),
        ("a", None, " ", "4", 9),
    ]
    return make_df(spark, ddl, [*rows, ("b", "South", "7", "x", 1)])


def test_recipe_reshapes_and_numbers_each_dataset_independently(spark, sheets):
    steps = [
        {"op": "drop_empty_rows"},
        {"op": "number_records", "name": "record"},
        {"op": "move", "name": "record", "index": 0},
        {"op": "rename", "mapping": {"Place/Name": "place"}},
        {"op": "unpivot", "start": "1.22", "key": "day", "value": "total"},
        {"op": "cast", "types": {"total": "int"}},
        {
            "op": "lookup",
            "dimension": "ids",
            "on": ["place"],
            "values": ["id"],
            "order": ["id"],
        },
        {"op": "number_rows", "name": "row"},
        {"op": "add", "name": "half", "expression": "total / 2", "index": 0},
        {"op": "force_not_null", "names": ["place"]},
        {"op": "defaults", "defaults": {"total": 0, "deaths": 0}},
    ]
    ids = make_df(spark, "place string, id int", [("South", 2)])
    result = apply_recipe(sheets, steps, {"ids": ids})
    assert (
        get_data_columns(result) == "half record place day total id row deaths".split()
    )
    assert_rows(
        result.drop(POSITION_COLUMN),
        [
            (0.5, 1, "North", "1.22", 1, None, 1, 0, "a"),
            (1.5, 1, "North", "1.23", 3, None, 2, 0, "a"),
            (2.0, 1, "", "1.23", 4, None, 3, 0, "a"),
            (3.5, 1, "South", "1.22", 7, 2, 1, 0, "b"),
            (None, 1, "South", "1.23", None, 2, 2, 0, "b"),
        ],
    )


def test_recipe_builds_location_table(spark):
    ddl = f"Country string, Lat string, `1/22/20` string, {DATASET_COLUMN} string, {POSITION_COLUMN} int"
    sheet = make_df(spark, ddl, [("US", "1", "0", "s", 4), ("Aland", "1", "0", "s", 9)])
    body = '{"features": [{"properties": {"region": "Plains"}}]}'
    responses = make_df(spark, "latitude string, body string, id int", [("1", body, 1)])
    region_expr = "get_json_object(body, '$.features[0].properties.region')"
    steps = [
        {"op": "select", "names": ["Country", "Lat"]},
        {"op": "number_rows", "name": "loc_id"},
        {"op": "rename", "mapping": {"Country": "country", "Lat": "latitude"}},
        {
            "op": "lookup",
            "dimension": "a",
            "on": ["latitude"],
            "values": ["body"],
            "order": ["id"],
        },
        {
            "op": "add",
            "name": "us_state",
            "expression": f"if(country = 'US', {region_expr}, NULL)",
        },
    ]
    locations = apply_recipe(sheet, steps, {"a": responses})
    assert_rows(locations.select("loc_id", "us_state"), [(1, "Plains"), (2, None)])


def test_merged_records_render_as_one_entry_each(sheets):
    records = apply_recipe(sheets, [{"op": "merge_records"}])
    template = json_cells(get_data_columns(records), "${Place/Name}: ${1.23}")
    assert_rows(
        records.select(template.row), [('"North": ["3","","4"]',), ('"South": ["x"]',)]
    )


def test_select_positions_and_limit_apply_per_dataset(sheets):
    steps = [
        {"op": "select_positions", "positions": [3, 1]},
        {"op": "limit", "rows": 1},
    ]
    assert_rows(
        apply_recipe(sheets, steps), [("3", "North", "a", 5), ("x", "South", "b", 1)]
    )


def test_invalid_steps_raise_value_error(sheets):
    for invalid_call in (
        lambda: apply_recipe(sheets, [{"op": "explode"}]),
        lambda: apply_recipe(sheets, [{"op": "lookup", "dimension": "ids"}]),
        lambda: rename_columns(sheets, {"Place": "place"}),
        lambda: drop_columns(sheets, ["Place"]),
        lambda: select_positions(sheets, [0]),
        lambda: filter_facets(sheets, [{"kind": "map", "column": "1.22"}]),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_filters(spark):
    df = make_df(
        spark, "name string, n int", [("B.AY", 1), ("bxay", 2), (None, 3), ("É", None)]
    )

    def collect_names(filtered_df):
        return [name for name, _ in collect_rows(filtered_df)]

    def get_facet_matches(kind, column, **options):
        return collect_names(
            filter_facets(df, [{"kind": kind, "column": column, **options}])
        )

    assert collect_names(filter_regex(df, "[a-z]y")) == ["bxay"]
    assert collect_names(filter_equal(df, {"name": None, "n": 3})) == [None]
    assert len(collect_names(filter_facets(df, []))) == 4
    assert get_facet_matches("list", "name", values=["É", None]) == [None, "É"]
    assert get_facet_matches("range", "n", start=2, end=3) == ["bxay"]
    assert get_facet_matches("text", "name", text="b.ay") == ["B.AY"]
    assert get_facet_matches("text", "name", text="é") == []


def test_fetch_resolves_only_cache_misses(spark, sheets):
    ddl = "response_id bigint, place string, fetched_at timestamp, status int, body string"
    cached_responses = [
        (1, "North", None, 200, '{"a": "old"}'),
        (2, "South", None, 500, ""),
    ]
    cache = make_df(spark, ddl, cached_responses)

    def resolver(requests):
        status = "if(place = ' ', 404, 200) AS status"
        body = """'{"a": "new"}' AS body"""
        return requests.selectExpr("place", status, body)

    steps = [
        {"op": "rename", "mapping": {"Place/Name": "place"}},
        {
            "op": "fetch",
            "cache": "c",
            "request": ["place"],
            "name": "answer",
            "resolver": resolver,
        },
        {"op": "extract_json", "column": "answer", "paths": {"a": "$.a"}},
    ]
    fetched = apply_recipe(sheets, steps, {"c": cache}).select("place", "a")
    assert_rows(
        fetched, [("North", "old"), ("South", "new"), (" ", None), (None, None)]
    )


def test_deduplication_and_previous_values_apply_per_dataset(spark):
    day1, day2 = date(2020, 3, 1), date(2020, 3, 2)
    rows = [(day1, 1, "a", 1), (day2, 3, "a", 2), (day2, 9, "a", 3), (day2, 5, "b", 1)]
    steps = [
        {"op": "reject_repeats", "on": ["day"], "reason": "again"},
        {"op": "previous", "keys": [], "time": "day", "values": {"n": "before"}},
    ]
    df = make_df(
        spark, f"day date, n int, {DATASET_COLUMN} string, {POSITION_COLUMN} int", rows
    )
    valid_df, rejected_df = apply_recipe_with_rejects(df, steps)
    assert_rows(valid_df.select("n", "before"), [(1, None), (3, 1), (5, None)])
    assert_rows(rejected_df, [("a", "again", '{"day":"2020-03-02","n":9}')])
