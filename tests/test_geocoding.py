"""Tests for the geocode cache and the locations built from it. All responses are synthetic."""

import json
from http.client import IncompleteRead

import pytest

from tallyline.model import PLACE, POINT
from tallyline.operators.enrich import make_service_resolver
from tallyline.plans import schema
from tallyline.plans.geocoding import fetch_missing_geocodes, fill_cache
from tallyline.plans.normalize import assign_location_ids
from tallyline.plans.rebuild import build_locations
from tests.support import assert_rows, to_ddl, make_df, utc, write_tables

SHEET_SCHEMA = to_ddl({"row_pos": "bigint"} | dict.fromkeys((*PLACE, *POINT), "string"))


def answer(**properties):
    features = [{"properties": properties}, {"properties": {"county": "Next"}}]
    return json.dumps({"features": features})


def make_geocode_cache(spark, *attempts):
    rows = [
        (response_id, latitude, "0", utc("2020-03-01"), status, body)
        for response_id, (latitude, status, body) in enumerate(attempts)
    ]
    return make_df(spark, to_ddl(schema.GEOCODE_CACHE.columns), rows)


def test_service_is_called_once_per_point_and_retried_only_after_failure(
    spark, store, tmp_path
):
    call_log_path = tmp_path / "calls.txt"

    def fake_geocode(latitude, longitude):
        with call_log_path.open("a") as log:
            log.write(f"{latitude}\n")
        if latitude == "4":
            raise TimeoutError
        return (429, "slow down") if latitude == "5" else (200, f"new {latitude}")

    rows = [
        (n, None, "A", latitude, "0")
        for n, latitude in enumerate([*"1233345", "north", None])
    ]
    folder = write_tables(
        tmp_path,
        wide_confirmed=make_df(spark, SHEET_SCHEMA, rows),
        geocode_responses=make_geocode_cache(
            spark, ("1", 200, "old"), ("2", 500, "error")
        ),
    )
    resolver = make_service_resolver(fake_geocode, connections=2, pause_seconds=0)
    failures = [("4", None, "failed"), ("5", None, "failed")]
    for source in ("service", "cache"):
        responses_df = fetch_missing_geocodes(spark, folder, store, resolver)
        assert_rows(
            responses_df.select("latitude", "body", "source"),
            [
                ("1", "old", "cache"),
                ("2", "new 2", source),
                ("3", "new 3", source),
                *failures,
            ],
        )
    assert sorted(call_log_path.read_text().split()) == [*"234455"]
    ids_df = store.table(schema.GEOCODE_CACHE).read().select("response_id")
    assert_rows(ids_df, [(response_id,) for response_id in range(8)])


def test_failed_calls_store_null_body_and_completed_batches_survive_interruption(
    spark, store
):
    def fake_geocode(latitude, longitude):
        if latitude == "0":
            raise IncompleteRead(b"")
        return None if latitude == "1" else (200, "fine")

    resolver = make_service_resolver(fake_geocode, connections=2, pause_seconds=0)
    batch_sizes = []

    def fail_on_second_batch(requests_df):
        batch_sizes.append(requests_df.count())
        if len(batch_sizes) == 2:
            raise InterruptedError
        return resolver(requests_df)

    sheet_df = make_df(
        spark, SHEET_SCHEMA, [(n, None, "A", str(n), "0") for n in range(12)]
    )
    cache = store.table(schema.GEOCODE_CACHE)
    with pytest.raises(InterruptedError):
        fill_cache(sheet_df, cache, fail_on_second_batch, batch_requests=6)
    assert 0 < cache.read().count() == batch_sizes[0] < 12
    fill_cache(sheet_df, cache, resolver, batch_requests=6)
    attempts_df = cache.read()
    expected = [(str(n), None if n < 2 else "fine") for n in range(12)]
    assert_rows(attempts_df.select("latitude", "body").distinct(), expected)
    assert_rows(
        attempts_df.select("response_id"),
        [(n + 1,) for n in range(attempts_df.count())],
    )


def test_location_names_come_from_first_feature(spark, at_any_scale):
    full_response = answer(
        continent="West", region="State", county="County", locality="Town"
    )
    cache_df = make_geocode_cache(
        spark,
        ("1", 200, answer(continent="Outdated")),
        ("1", 200, full_response),
        ("1", 500, "error"),
        ("2", 200, answer(continent="", region=7, locality="Town")),
        ("3", 200, full_response[:-2]),
    )
    places = zip(
        ["US", " ", "A", "US", "US", "US", "A"], ["1", "1", "1", "2", "3", "1.0", ""]
    )
    sheet_df = make_df(
        spark,
        SHEET_SCHEMA,
        [(10 * n, "", *place, "0") for n, place in enumerate(places)],
    )
    locations_df, rejected_df = build_locations(assign_location_ids(sheet_df), cache_df)
    assert_rows(
        locations_df.select(
            "loc_id", "continent", "us_state", "us_county", "us_locality"
        ),
        [
            (1, "West", "State", "County", "Town"),
            (3, "West", None, None, None),
            (4, None, None, None, "Town"),
            (5, None, None, None, None),
            (6, None, None, None, None),
        ],
    )
    reasons_df = rejected_df.select("row_pos", "reason")
    assert_rows(reasons_df, [(10, "missing_country"), (60, "missing_point")])
