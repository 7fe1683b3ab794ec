"""Tests for column expressions. All malformed inputs are synthetic."""

import json
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, from_json, lit, size, transform, when

from tallyline.functions import delimited, documents, text, times, values
from tallyline.functions.sql import register_functions
from tallyline.operators.columns import project_points
from tests import plain
from tests.support import assert_rows, make_df, collect_rows, utc


def assert_expression_results(spark, expression, cases, input_type="string"):
    input_df = make_df(spark, f"v {input_type}", [(value,) for value in cases])
    assert dict(collect_rows(input_df.select("v", expression.alias("result")))) == cases


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_parse_count_accepts_only_32_bit_integers(spark):
    valid = {" 12 ": 12, "+7": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    invalid = ["2147483648", "1.0", "1e3", "\t1", "1\n", "1 2", "١٢", "-", "", None]
    assert_expression_results(
        spark, text.parse_count("v"), valid | dict.fromkeys(invalid)
    )


def test_coordinate_parsers_accept_only_decimals_in_range(spark):
    invalid = ["90.01", ".5", "5.", "1e1", "NaN", "4d", "", None]
    valid = {" -90 ": -90.0, "+1.50": 1.5}
    assert_expression_results(
        spark, text.parse_latitude("v"), valid | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark, text.parse_longitude("v"), {"180": 180.0, "-180.1": None}
    )


def test_parse_timestamp_accepts_supported_formats_and_rejects_invalid_values(spark):
    valid = {
        "2020-02-29T10:00:05": utc("2020-02-29 10:00:05"),
        " 2020-02-29 10:00:05 ": utc("2020-02-29 10:00:05"),
        "1/22/20": utc("2020-01-22"),
        "01/02/99 9:05": utc("2099-01-02 09:05"),
        "12/31/2020 23:59": utc("2020-12-31 23:59"),
    }
    invalid = [
        "2/30/20",
        "2021-02-29 00:00:00",
        "1/1/20 24:00",
        "1/1/202",
        "2020-01-01",
        "",
    ]
    assert_expression_results(
        spark, times.parse_timestamp("v"), valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("width, start", [(2, 22), (3, 21), (7, 20)])
def test_buckets_are_aligned_to_the_same_monday(spark, width, start):
    day = date(2020, 1, 22)
    expected_start = date(2020, 1, start)
    before_origin = date(2000, 1, 3) - timedelta(days=width)
    assert times.bucket_start(width, day) == expected_start
    date_cases = {day: expected_start, date(2000, 1, 2): before_origin}
    assert_expression_results(spark, times.day_bucket(width, "v"), date_cases, "date")
    timestamp_cases = {
        utc("2020-01-22 23:59:59"): times.utc_midnight(expected_start),
        utc("2000-01-02 23:59:59.999999"): times.utc_midnight(before_origin),
    }
    assert_expression_results(
        spark,
        times.time_bucket(timedelta(days=width), "v"),
        timestamp_cases,
        "timestamp",
    )
    assert_expression_results(
        spark,
        times.bucket_window(timedelta(days=width), "v")["start"],
        timestamp_cases,
        "timestamp",
    )


def test_dates_and_timestamps_ignore_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    cases = {
        "1/22/20 23:00": date(2020, 1, 22),
        "1969-12-31 23:59:59": date(1969, 12, 31),
    }
    assert_expression_results(
        auckland_session, times.utc_date(times.parse_timestamp("v")), cases
    )


def test_splitting_matches_reference_parser_for_all_short_strings(spark):
    texts = generate_all_strings('a,"\r\n', 5)
    parsed = transform(
        delimited.split_records("v"), lambda r: delimited.split_fields(r)
    )
    records = when(delimited.is_well_formed("v"), parsed)
    assert_expression_results(spark, records, {t: plain.records(t) for t in texts})
    assert_expression_results(
        spark, delimited.split_lines("v"), {t: plain.lines(t) for t in texts}
    )
    assert_expression_results(
        spark,
        delimited.split_fields("v"),
        {t: plain.fields(t) for t in generate_all_strings('a ,"', 5)},
    )


def test_very_long_fields_and_records_do_not_overflow_the_stack(spark):
    line = '"' + 'a""' * 50_000 + '",' + "b," * 50_000
    assert_expression_results(spark, size(delimited.split_fields("v")), {line: 50_002})
    assert_expression_results(
        spark, delimited.is_well_formed("v"), {f"{line}\n" * 3: True}
    )
    assert_expression_results(
        spark, size(delimited.split_records("v")), {f"{line}\n" * 3: 3}
    )


@pytest.mark.parametrize("separator", [",", "\t", "|", "^"])
def test_join_and_split_fields_round_trip(spark, separator):
    record = delimited.join_fields(["v", "v"], separator)
    cases = {t: [t, t] for t in generate_all_strings('a"\n' + separator, 3)}
    assert_expression_results(spark, delimited.split_fields(record, separator), cases)


def test_parse_json_document_requires_a_single_valid_json_value(spark):
    texts = [
        '{"a":1} x',
        "1 2",
        "1,2",
        '{}]["',
        "{'a':1}",
        "NaN",
        "01",
        "[1,]",
        '"a\tb"',
        " ",
        "",
    ]
    texts += [
        ' \n{"a":[1]}\r',
        "null",
        "1e2",
        '{"a":1,"a":2}',
        *generate_all_strings('[],1"', 4),
    ]
    is_valid = documents.parse_json_document("v").isNotNull()
    assert_expression_results(
        spark, is_valid, {t: bool(plain.document(t)) for t in texts}
    )


def test_json_extractors_return_null_on_type_mismatch(spark):
    json_values = [
        '"7"',
        "7",
        "7.0",
        "7e0",
        "3000000000",
        "true",
        "null",
        "[7]",
        '1,"a":"\\u00e9"',
    ]
    parsed_df = make_df(
        spark, "v string", [('{"a":%s}' % value,) for value in json_values]
    ).select(documents.parse_json_document("v").alias("d"))
    extractors = [documents.json_field, documents.json_integer, documents.json_number]
    assert collect_rows(
        parsed_df.select(
            *[extract("d", "$.a").alias(extract.__name__) for extract in extractors]
        )
    ) == [
        ("7", None, None),
        (None, 7, 7.0),
        (None, None, 7.0),
        (None, None, 7.0),
        (None, None, 3e9),
        *[(None, None, None)] * 3,
        ("é", None, None),
    ]


def test_json_contains_requires_one_element_to_match_all_pairs(spark):
    document = documents.parse_json_document("v")
    cases = {
        '{"f":[{"a":"x"},{"b":1,"a":"x","c":null}]}': True,
        '{"f":[{"a":"x","c":null},{"b":1,"c":null}]}': False,
        '{"f":[{"a":"x","b":"1","c":null}]}': False,
        '{"f":[{"a":"x","b":1}]}': False,
        '{"f":{"a":"x","b":1,"c":null}}': False,
        '{"f":[': False,
    }
    assert_expression_results(
        spark,
        documents.json_contains(document, "$.f", {"a": "x", "b": 1, "c": None}),
        cases,
    )
    key_cases = {
        '{"g":{"a.b":null}}': True,
        '{"g":{"a":{"b":1}}}': False,
        '{"g":["a.b"]}': False,
    }
    assert_expression_results(
        spark, documents.json_has_key(document, "$.g", "a.b"), key_cases
    )


def test_special_characters_are_escaped_for_json_and_html(spark):
    special_chars = 'a"\\\b\t\n\f\r/é𠀋'
    json_cases = {
        special_chars: json.dumps(special_chars, ensure_ascii=False),
        "\x1f": '"\\u001F"',
        None: "null",
    }
    assert_expression_results(spark, documents.json_encode("v"), json_cases)
    assert_expression_results(
        spark,
        text.html_escape("v"),
        {"<a & \"b\" 'c'>": "&lt;a &amp; &quot;b&quot; 'c'&gt;"},
    )


def test_composite_lookup_keys_do_not_collide(spark):
    parts = list(product(generate_all_strings("a|\\", 2), repeat=2))
    keys_df = make_df(spark, "a string, b string", parts).select(
        text.build_lookup_key(["a", "b"])
    )
    assert len(set(collect_rows(keys_df))) == len(parts)


def test_string_and_numeric_helpers(spark):
    assert_expression_results(
        spark, text.format_text("{${v}} ${v}"), {"x": "{x} x", None: "{} "}
    )
    assert_expression_results(
        spark, text.file_stem("v"), {"a.b/c.v2.csv": "c.v2", "plain": "plain"}
    )
    assert_expression_results(
        spark,
        values.value_if(col("v") == "US", "v", "-"),
        {"US": "US", "us": "-", None: "-"},
    )
    assert_expression_results(
        spark, values.difference("v", lit(-1)), {2**31 - 1: 2**31, None: None}, "int"
    )
    numbers = from_json("v", "array<bigint>")
    assert_expression_results(
        spark, values.array_median(numbers), {"[9,1,2]": 2.0, "[4,1]": 2.5, "[]": None}
    )


def test_projection_matches_known_coordinates_in_python_and_sql(spark):
    expected = [
        (45.0, -100.0, 0.0, 0.0),
        (40.0, -75.0, 2091294.83, -235165.70),
        (30.0, 120.0, -5333154.39, 7881434.97),
        (-45.0, 80.0, None, None),
        (999.0, 0.0, None, None),
        (None, 0.0, None, None),
    ]
    points_df = make_df(
        spark, "latitude double, longitude double", [row[:2] for row in expected]
    )
    register_functions(spark)
    sql_df = points_df.selectExpr(
        "*", "project_point(longitude, latitude) AS p"
    ).select("*", "p.*")
    for projected_df in (project_points(points_df), sql_df):
        assert_rows(
            projected_df.selectExpr(*points_df.columns, "round(x, 2)", "round(y, 2)"),
            expected,
        )
