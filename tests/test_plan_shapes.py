"""Check physical plans for performance problems that small inputs would not reveal."""

import re

import pytest

from tallyline.plans import (
    adhoc,
    comparisons,
    exports,
    fits,
    geocoding,
    imports,
    normalize,
    places,
    rollups,
    trends,
)
from tests.support import data_folder

SHUFFLE_COUNTS = {
    exports.filter_reports_by_facets: 0,
    geocoding.flatten_geocode_features: 0,
    imports.import_delimited_files: 0,
    imports.union_files_by_header: 0,
    normalize.unpivot_wide_cells: 0,
    fits.fit_growth_rates: 1,
    trends.fill_series_gaps: 1,
    trends.flag_count_spikes: 1,
    trends.moving_average_7day: 1,
    trends.range_totals: 1,
    trends.week_over_week: 1,
    comparisons.continent_daily_series: 2,
    places.same_time_increments: 2,
    rollups.weekly_country_report: 2,
    adhoc.sql_state_weekly: 2,
}


def explain_query(query, spark):
    query_execution = query(spark, data_folder("sf0.001"))._jdf.queryExecution()
    return spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")


@pytest.mark.parametrize("query", SHUFFLE_COUNTS, ids=lambda query: query.__name__)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(spark, query):
    plan = explain_query(query, spark)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == SHUFFLE_COUNTS[query]
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_predicate_pushdown_and_column_pruning(spark):
    report_plan = explain_query(rollups.weekly_country_report, spark)
    assert (
        "EqualTo(country_region,US)" in report_plan
        and "deaths_total" not in report_plan
    )
    assert "GreaterThanOrEqual(observation_date,2020-02-19)" in explain_query(
        trends.range_totals, spark
    )
    assert "LessThan(confirmed,50000)" in explain_query(
        exports.filter_reports_by_facets, spark
    )


def test_json_document_is_parsed_once(spark):
    assert explain_query(geocoding.search_geocode_json, spark).count("parseJson") == 1


def test_single_country_sql_filters_totals_before_shuffle(spark):
    operators = re.findall(
        r"^\(\d+\) (\w+)", explain_query(adhoc.sql_state_weekly, spark), re.MULTILINE
    )
    assert (
        operators.index("BroadcastHashJoin")
        < operators.index("Exchange")
        < operators.index("Window")
    )


def test_delimited_exports_are_read_back_with_text_scan_and_no_shuffle(spark):
    plan = explain_query(exports.export_delimited_reports, spark)
    assert "Scan text" in plan and not re.search("binaryFile|Exchange", plan)
