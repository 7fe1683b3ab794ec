"""Query tests on small synthetic datasets with manually calculated expected results."""

import csv
import math
from datetime import date, timedelta

import pytest

from tallyline.plans import (
    adhoc,
    comparisons,
    fits,
    geocoding,
    maps,
    normalize,
    places,
    rebuild,
    schema,
    staging,
    trends,
)
from tests.support import assert_rows, to_ddl, make_df, utc, write_tables

SHEET_COLUMNS = {"row_pos": "bigint"} | dict.fromkeys(
    (
        "province_state",
        "country_region",
        "d_3_1_20",
        "d_3_2_20",
        "latitude",
        "longitude",
    ),
    "string",
)
TABLE_SCHEMAS = {
    "daily_reports": schema.REPORT_FEED_SCHEMA,
    "location_totals": schema.DAY_TOTALS.columns,
    "locations": {"loc_id": "bigint"}
    | dict.fromkeys(("province_state", "country_region"), "string")
    | dict.fromkeys(("latitude", "longitude"), "double")
    | dict.fromkeys(("continent", "us_state", "us_county", "us_locality"), "string"),
    "geocode_responses": {"response_id": "bigint", "status": "int"}
    | dict.fromkeys(("body", "latitude", "longitude"), "string"),
    "gazetteer": {"area_id": "bigint", "parent_id": "bigint"}
    | dict.fromkeys(("layer", "area_name"), "string")
    | dict.fromkeys(("west", "south", "east", "north"), "double"),
    **dict.fromkeys(("wide_confirmed", "wide_deaths", "wide_recovered"), SHEET_COLUMNS),
}


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a query on null-padded rows, first asserting that empty input gives an empty result."""

    def write_input_tables(tables):
        dfs = {}
        for name, rows in tables.items():
            padded = [
                (*row, *[None] * (len(TABLE_SCHEMAS[name]) - len(row))) for row in rows
            ]
            dfs[name] = make_df(spark, to_ddl(TABLE_SCHEMAS[name]), padded)
        return write_tables(tmp_path_factory.mktemp("tables"), **dfs)

    def run_query(query, *args, **tables):
        assert query(spark, write_input_tables(dict.fromkeys(tables, []))).isEmpty()
        return query(spark, write_input_tables(tables), *args)

    return run_query


def march(day):
    return date(2020, 3, 1) + timedelta(days=day - 1)


def at(day, hour=0):
    return utc(str(march(day))) + timedelta(hours=hour)


def make_report(report_id, place, time, confirmed=None, file_day=1, point=()):
    return (
        report_id,
        march(file_day),
        at(file_day),
        *place,
        time,
        confirmed,
        None,
        None,
        *point,
    )


def totals(loc_id, confirmed_by_day, deaths=0):
    return [
        (loc_id, march(day), total, deaths, 0)
        for day, total in confirmed_by_day.items()
    ]


def test_country_totals_forward_fill_latest_count_per_place(ask):
    reports = [
        make_report(1, ("N", "A"), at(1), 10),
        make_report(2, ("N", "A"), at(1, 23), 12),
        make_report(3, (None, "A"), at(3), 5),
        make_report(4, ("N", "A"), at(4), 99),
        make_report(5, ("N", "A"), at(4), None, file_day=2),
        make_report(6, ("N", None), at(1), 7),
    ]
    assert_rows(
        ask(places.country_totals_as_of, daily_reports=reports),
        [
            ("A", march(1), 12, 1, 1),
            ("A", march(2), 12, 1, 0),
            ("A", march(3), 17, 2, 1),
        ],
    )


def test_reconciliation_uses_latest_daily_report_and_lowest_location_id(ask):
    reports = [
        make_report(1, ("", "A"), at(1, 9), 5),
        make_report(2, ("", "A"), at(1, 8), 4, file_day=3),
        make_report(3, (None, "A"), at(2), None),
        make_report(4, ("", "A"), at(3), 7),
        make_report(5, ("", "a"), at(1), 1),
    ]
    result_df = ask(
        places.reconcile_reports_totals,
        daily_reports=reports,
        locations=[(8, "", "A"), (2, None, "A")],
        location_totals=totals(2, {1: 5, 2: 6}) + totals(8, {1: 5}),
    )
    assert_rows(
        result_df,
        [
            (2, march(2), None, 6, "differs"),
            (2, march(3), 7, None, "only_reports"),
            (8, march(1), None, 5, "only_totals"),
        ],
    )


def test_new_places_get_ids_in_first_report_order(ask):
    places_by_id = {
        9: ("", "B"),
        3: (None, "Z"),
        4: ("", "A"),
        5: ("", "A "),
        1: ("N", None),
    }
    places_by_id[12] = ("", "Z")
    result_df = ask(
        places.extend_location_ids,
        daily_reports=[
            make_report(n, place, None) for n, place in places_by_id.items()
        ],
        locations=[(40, "", "A"), (7, None, "A")],
    )
    assert_rows(
        result_df,
        [
            ("", "A", 7, False),
            ("", "Z", 41, True),
            ("", "A ", 42, True),
            ("", "B", 43, True),
        ],
    )


def test_aliases_merge_transitively_within_country_ignoring_placeholder_coordinates(
    ask,
):
    reports = [
        make_report(1, ("Old", "A"), None, file_day=2, point=(1.0, 1.0)),
        make_report(2, ("Mid", "A"), None, file_day=2, point=(1.0, 1.0)),
        make_report(3, ("Mid", "A"), None, file_day=2, point=(2.0, 2.0)),
        make_report(4, ("New", "A"), None, file_day=3, point=(2.0, 2.0)),
        make_report(5, ("New", "A"), None, file_day=1, point=(0.0, 0.0)),
        make_report(6, (None, "A"), None, point=(0.0, 0.0)),
        make_report(7, ("Far", "B"), None, point=(1.0, 1.0)),
    ]
    assert_rows(
        ask(places.merge_place_aliases, daily_reports=reports),
        [*[(name, "A", "New", 3) for name in ("Old", "Mid", "New")], ("", "A", "", 1)]
        + [("Far", "B", "Far", 1)],
    )


def test_first_and_last_reports_preserve_nulls(ask):
    reports = [
        make_report(1, ("", "A"), at(1), None),
        make_report(2, (None, "A"), at(2, 23), 8, file_day=5),
        make_report(3, ("", "A"), at(2, 23), 9, file_day=4),
        make_report(4, ("", "B"), at(5, 1), 3),
    ]
    assert_rows(
        ask(places.first_last_reports, daily_reports=reports),
        [
            ("", "A", 2, at(1), at(2, 23), None, 8, *[None] * 4, 3),
            ("", "B", 1, at(5, 1), at(5, 1), 3, 3, *[None] * 4, 0),
        ],
    )


def test_constraints_distinguish_duplicates_from_key_conflicts(ask):
    reports = [make_report(1, ("", "A"), at(1))] * 3 + [
        make_report(2, (None, "A"), at(1))
    ]
    reports += [make_report(3, ("", "A"), at(1), file_day=2)]
    reports += [
        make_report(4, ("", None), None),
        make_report(5, ("", "A"), None),
        make_report(6, ("", "A"), None),
    ]
    result_df = ask(staging.check_report_constraints, daily_reports=reports).drop(
        "file_date"
    )
    key_violations = [(1, "redelivered", 3), (1, "key_clash", 2), (2, "key_clash", 2)]
    null_violations = [
        (4, "country_null", 1),
        *[(n, "time_null", 1) for n in (4, 5, 6)],
    ]
    assert_rows(result_df, key_violations + null_violations)


def test_geocode_cache_matches_exact_text_and_queues_unresolved_requests(ask, store):
    def make_sheet(*latitudes):
        return [
            (n, "", "A", "", "", latitude, "2") for n, latitude in enumerate(latitudes)
        ]

    result_df = ask(
        geocoding.attach_cached_responses,
        store,
        wide_confirmed=make_sheet("1.5", "1.50", "91"),
        wide_deaths=make_sheet("1.5", "3", "3"),
        wide_recovered=make_sheet("north"),
        geocode_responses=[
            (1, 200, "old", "1.5", "2"),
            (2, 200, None, "1.5", "2"),
            (3, 500, "error", "1.5", "2"),
            (4, None, None, "3", "2"),
        ],
    )
    url = "reverse?layers=coarse&point.lat={}&point.lon=2".format
    assert_rows(
        result_df,
        [
            (url("1.5"), 2, 3, 2, None, "hit"),
            (url("1.50"), 1, 0, None, None, "miss"),
            (url("3"), 2, 1, None, None, "failed"),
        ],
    )
    pending_df = store.table(schema.GEOCODE_WORK_LIST).read()
    assert_rows(
        pending_df, [(url("1.50"), "1.50", "2", "miss"), (url("3"), "3", "2", "failed")]
    )


def test_valid_json_bodies_are_stored_and_invalid_bodies_quarantined(ask, store):
    cases = [
        (None, "no_body", None),
        (" ", "invalid_json", None),
        ('{"features": [{}]', "invalid_json", None),
        ('{"features": [{}]} {}', "invalid_json", None),
        ('{"Features": [{}], "features": {}}', "no_features", 0),
        ("null", "no_features", 0),
        (' {"features": [{}, null]}\n', "ok", 2),
    ]
    responses = [(n, 404, body) for n, (body, *_) in enumerate(cases)]
    result_df = ask(
        geocoding.validate_geocode_bodies, store, geocode_responses=responses
    )
    assert_rows(result_df, [(n, 404, *case[1:]) for n, case in enumerate(cases)])
    stored_df = (
        store.table(schema.GEOCODE_DOCUMENTS).read().filter("document IS NOT NULL")
    )
    assert_rows(stored_df.drop("document"), [(n, cases[n][0]) for n in (4, 5, 6)])
    quarantined_df = store.table(schema.REJECTED_BODIES).read()
    assert_rows(quarantined_df, [(n, cases[n][1], cases[n][0]) for n in range(4)])


def test_property_type_mismatch_preserves_other_feature_fields(ask):
    body = r"""{"features": [null, {"geometry": {"coordinates": [3, "4"]},
        "properties": {"layer": 7, "name": " é", "Country": "A", "distance": 1e-1}}]}"""
    responses = [(1, 500, body), (2, 200, body[:-1])]
    result_df = ask(geocoding.flatten_geocode_features, geocode_responses=responses)
    assert_rows(
        result_df,
        [(1, 1, *[None] * 10), (1, 2, None, " é", *[None] * 5, 0.1, 3.0, None)],
    )


SHEETS = {
    "wide_confirmed": [
        (5, None, "A", "1", "2"),
        (7, "", "A", "8", "9"),
        (9, "", "B", " 3", "1.5"),
    ],
    "wide_deaths": [
        (1, "", "B", "0", " "),
        (2, "", "A", "0", None),
        (3, "", "b", "x", "4"),
    ],
    "wide_recovered": [(1, "", "A", "1", "-1"), (2, "", "B", "2", "2147483648")],
}


def test_wide_row_audit_matches_keys_exactly_and_counts_cells(ask):
    assert_rows(
        ask(normalize.audit_wide_rows, **SHEETS),
        [
            ("confirmed", 5, 1, "ok", 2, 0, 0),
            ("confirmed", 7, 1, "repeated", 2, 0, 0),
            ("confirmed", 9, 3, "ok", 1, 0, 1),
            ("deaths", 1, 3, "ok", 1, 1, 0),
            ("deaths", 2, 1, "ok", 1, 1, 0),
            ("deaths", 3, None, "unknown", 1, 0, 1),
            ("recovered", 1, 1, "ok", 2, 0, 0),
            ("recovered", 2, 3, "ok", 1, 0, 1),
        ],
    )


def test_collation_losses_list_days_with_incomplete_metrics(ask):
    expected = [("", "A", march(2), 2, None, -1), ("", "b", march(2), None, 4, None)]
    assert_rows(ask(normalize.collation_losses, **SHEETS), expected)


def test_location_lookup_is_exported_as_csv(ask, store, tmp_path):
    body = '{"features": [{"properties": {"region": "Plains"}}]}'
    sheet = [(1, "", "A", "", "", "", ""), (2, 'N, "E"', "US", "", "", "45", "-100")]
    tables = {
        "wide_confirmed": sheet,
        "geocode_responses": [(1, 200, body, "45", "-100")],
    }
    ask(rebuild.build_location_lookup, store, str(tmp_path), **tables)
    [row] = [
        row for path in tmp_path.glob("*.csv") for row in csv.DictReader(path.open())
    ]
    columns = ("loc_id", "province_state", "us_state", "x", "geocode_json")
    assert [row[column] for column in columns] == ["2", 'N, "E"', "Plains", "0.0", body]


def test_week_over_week_requires_row_exactly_seven_days_earlier(ask):
    series = totals(1, {1: 10, 8: 14, 15: 12, 22: 20, 30: 25})
    assert_rows(
        ask(trends.week_over_week, location_totals=series).drop(
            "loc_id", "observation_date"
        ),
        [
            (10, None, None, None, None),
            (14, 10, 4, None, None),
            (12, 14, -2, 4, -0.5),
            (20, 12, 8, -2, None),
            (25, None, None, None, None),
        ],
    )


def test_gaps_are_detected_only_between_rows_of_same_location(ask):
    series = totals(1, {1: 1, 2: 2, 4: 5, 9: 3}) + totals(2, {20: 1, 21: 1})
    gaps = [(1, march(3), march(3), 1, 2, 5), (1, march(5), march(8), 4, 5, 3)]
    assert_rows(ask(trends.find_series_gaps, location_totals=series), gaps)


def test_moving_average_covers_seven_calendar_days(ask):
    series = totals(1, {1: 0, 2: 10, 3: 6, 8: 50, 9: 57})
    assert_rows(
        ask(trends.moving_average_7day, location_totals=series).drop("loc_id"),
        [
            (march(1), None, 0, None),
            (march(2), 10, 1, 10.0),
            (march(3), -4, 2, 3.0),
            (march(8), None, 2, 3.0),
            (march(9), 7, 2, 1.5),
        ],
    )


def test_spikes_require_baseline_and_both_thresholds(ask):
    def cumulative(loc_id, *deltas):
        return totals(
            loc_id, {day + 1: sum(deltas[:day]) for day in range(len(deltas) + 1)}
        )

    series = (
        cumulative(1, *[10] * 7, 50)
        + cumulative(2, *[9, 10] * 4, 50)
        + cumulative(3, *[1] * 7, 49)
    )
    series += cumulative(4, *[1] * 6, 900) + cumulative(5, -1)
    flags = [(2, march(10), 50, 9.5, "spike"), (5, march(2), -1, None, "correction")]
    assert_rows(ask(trends.flag_count_spikes, location_totals=series), flags)


def test_rates_are_null_when_denominator_is_zero_or_missing(ask):
    series = totals(1, {1: 0, 2: 8, 3: 2, 5: 4}, deaths=4)
    assert_rows(
        ask(trends.metric_rates, location_totals=series).drop(
            "loc_id", "observation_date"
        ),
        [(None, None, None), (None, 0.5, 0.0), (-0.75, 2.0, 0.0), (None, 1.0, 0.0)],
    )


LOCATION_TABLES = {
    "locations": [
        (1, "", "US", 45.1, -100.1, "West", "Plains"),
        (2, "", "US", 45.2, -100.2, "West", None),
        (3, "", "us", 0.0, 0.0, None, "Plains"),
        (4, "", "US", 45.0, -100.0, "West", "Idle"),
    ],
    "location_totals": [
        *totals(1, {1: 5, 2: 9, 3: 7, 5: 8}, deaths=1),
        *totals(2, {2: 20}),
        *totals(3, {2: 300}),
        *totals(99, {2: 4000}),
    ],
}


def test_facets_distinguish_unknown_values_from_subtotals(ask):
    result_df = ask(comparisons.facet_totals, **LOCATION_TABLES)
    assert_rows(
        result_df.groupBy("depth").sum("confirmed"),
        [(depth, 328) for depth in range(6)],
    )
    assert_rows(
        result_df.filter("depth IN (0, 3)").drop("us_locality", "recovered"),
        [
            (0, None, None, None, None, 3, 328, 1),
            (3, "West", "US", "Plains", None, 1, 8, 1),
            (3, "West", "US", "", None, 1, 20, 0),
            (3, "", "us", "Plains", None, 1, 300, 0),
        ],
    )


def test_continent_series_counts_restarts_and_keeps_unknown_locations(ask):
    assert_rows(
        ask(comparisons.continent_daily_series, **LOCATION_TABLES).drop(
            "new_recovered"
        ),
        [
            ("West", march(1), 1, 1, 5, 1),
            ("West", march(2), 2, 1, 24, 0),
            ("West", march(3), 1, 0, -2, 0),
            ("West", march(5), 1, 1, 8, 1),
            ("", march(2), 2, 2, 4300, 0),
        ],
    )


def test_grid_totals_floor_cell_indexes_and_sum_weekly_peaks(ask):
    cells = [(-1, 0, date(2020, 2, 24), 1, 5, 1), (-1, 0, march(2), 2, 29, 1)]
    assert_rows(ask(maps.equal_area_grid_totals, **LOCATION_TABLES), cells)


def test_state_weeks_start_on_monday_and_deltas_restart_after_gap(ask):
    assert_rows(
        ask(adhoc.sql_state_weekly, **LOCATION_TABLES),
        [
            ("Plains", date(2020, 2, 24), 1, 5, 1, 5),
            ("Plains", march(2), 1, 10, 1, 9),
            ("", march(2), 1, 20, 0, 20),
        ],
    )


def test_alignment_starts_at_threshold_and_keeps_later_rows_below_it(ask):
    series = (
        totals(1, {1: 99, 2: 100, 4: 80}) + totals(2, {7: 105}) + totals(3, {1: 99})
    )
    assert_rows(
        ask(comparisons.align_since_threshold, location_totals=series),
        [
            (1, 0, march(2), 100, 2, 102.5),
            (1, 2, march(4), 80, 1, 80.0),
            (2, 0, march(7), 105, 2, 102.5),
        ],
    )


def test_area_totals_include_boundaries_break_ties_by_id_and_handle_cycles(ask):
    areas = [
        (1, 2, "county", "Small", 0.0, 0.0, 1.0, 1.0),
        (5, None, "county", "Twin", 0.0, 0.0, 1.0, 1.0),
        (2, 3, "region", "Across", 170.0, -5.0, 5.0, 5.0),
        (3, 2, "country", "Boxless"),
    ]
    points = {1: (1.0, 1.0), 2: (0.0, -179.0), 3: (50.0, 50.0), 4: (0.5, 0.5)}
    result_df = ask(
        maps.area_hierarchy_totals,
        gazetteer=areas,
        locations=[(loc_id, "", "A", *point) for loc_id, point in points.items()],
        location_totals=totals(1, {1: 9, 2: 7})
        + totals(2, {1: 20})
        + totals(3, {1: 300}),
    )
    assert_rows(
        result_df.drop("layer", "area_name"),
        [(1, 1, 1, 7), (2, 2, 1, 27), (3, 2, 0, 27)],
    )


def test_growth_fit_requires_five_positive_days_per_two_week_window(ask):
    series = totals(1, {day: 3 * 2 ** (day - 2) for day in (3, 4, 5, 9, 15)})
    series += totals(2, dict.fromkeys(range(2, 7), 6))
    series += totals(3, {1: 1, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1})
    expected = [
        (1, march(2), 5, math.log(2), 3.0, 1.0),
        (2, march(2), 5, 0.0, 6.0, None),
    ]
    assert_rows(ask(fits.fit_growth_rates, location_totals=series), expected)


def test_death_lag_selects_best_fit_and_breaks_ties_by_smallest_lag(ask):
    def confirmed(day):
        return sum(10 * (i**2 % 23) for i in range(day + 4))

    series = [
        (1, march(day), confirmed(day), confirmed(day - 3) // 10, 0)
        for day in range(1, 22)
    ]
    series += totals(2, {day: confirmed(day) for day in range(1, 18)})
    series += totals(3, {day: confirmed(day) for day in range(1, 15)})
    locations = [(1, "", "Late"), (2, "", "Spared"), (3, "", "Brief")]
    result_df = ask(fits.fit_death_lag, location_totals=series, locations=locations)
    assert_rows(result_df, [("Late", 3, 0.1, 17), ("Spared", 0, 0.0, 16)])
